-- uses: customer_segments
SELECT customer_id, as_of_date, current_deposit_balance, current_loan_balance, worst_debt_group,
       final_segmentation_priority, final_segmentation
FROM customer_segments
