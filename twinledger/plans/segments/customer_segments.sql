-- uses: dated_segments
SELECT day AS as_of_date, customer_id, customer_name, tier_code, tier_name, tier_type, customer_class, district,
       age_group, occupation, status, risk_score, worst_debt_group,
       current_deposit_balance, avg_deposit_balance_90d, avg_deposit_balance_365d,
       current_loan_balance, avg_loan_balance_90d, avg_loan_balance_365d,
       total_relationship_value, net_position, balance_ratio, deposit_share, loan_share,
       num_deposit_accounts, num_loan_accounts, num_products, num_product_group,
       first_relationship_date, relationship_tenure_days, num_active_accounts, num_closed_accounts_90d,
       deposit_trend_ratio, loan_trend_ratio, relationship_trend_ratio,
       value_segment, relationship_segment, product_segment, life_cycle_segment, risk_flag, value_flag, risk_segment,
       has_collateral_loan, final_segmentation_priority, final_segmentation
FROM dated_segments
