-- uses: dated_ratios
SELECT customer_id, day AS as_of_date, total_relationship_value, net_position, balance_ratio, deposit_share, loan_share,
       deposit_trend_ratio, loan_trend_ratio, relationship_trend_ratio
FROM dated_ratios
