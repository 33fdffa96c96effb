-- uses: holder_features
SELECT *,
       current_deposit_balance + current_loan_balance AS total_relationship_value,
       current_deposit_balance - current_loan_balance AS net_position,
       if(total_relationship_value > 0, abs(net_position) / total_relationship_value, 0) AS balance_ratio,
       if(total_relationship_value > 0, current_deposit_balance / total_relationship_value, 0) AS deposit_share,
       if(total_relationship_value > 0, current_loan_balance / total_relationship_value, 0) AS loan_share,
       avg_deposit_balance_90d + avg_loan_balance_90d AS q,
       avg_deposit_balance_365d + avg_loan_balance_365d AS y,
       avg_deposit_balance_90d / nullif(greatest(avg_deposit_balance_365d, 0), 0) AS deposit_trend_ratio,
       avg_loan_balance_90d / nullif(greatest(avg_loan_balance_365d, 0), 0) AS loan_trend_ratio,
       q / nullif(greatest(y, 0), 0) AS relationship_trend_ratio
FROM customers JOIN holder_features USING (customer_id)
