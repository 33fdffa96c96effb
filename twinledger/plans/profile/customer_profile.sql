-- uses: dated_segments
SELECT customer_id, customer_name, tier_code, tier_name, tier_type, customer_class, district, age_group, occupation,
       status, risk_score, manager_id, manager_name, department,
       current_deposit_balance, current_loan_balance, total_relationship_value,
       deposit_trend_ratio, loan_trend_ratio, relationship_trend_ratio,
       value_segment, life_cycle_segment, risk_segment, final_segmentation
FROM dated_segments LEFT JOIN managers USING (manager_id)
