-- uses: dated_segments
SELECT customer_id, current_deposit_balance, current_loan_balance, relationship_segment FROM dated_segments
