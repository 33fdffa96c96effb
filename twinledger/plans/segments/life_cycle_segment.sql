-- uses: dated_segments
SELECT customer_id, num_active_accounts, relationship_tenure_days, life_cycle_segment FROM dated_segments
