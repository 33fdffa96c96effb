-- uses: customer_profile, customer_radar, account_breakdown
SELECT customer_id, customer_name, manager_name, final_segmentation, deposit_trend_ratio, loan_trend_ratio,
       deposit_axis, loan_axis, product_axis, tenure_axis, score_axis,
       count(account_no) AS account_rows, count(*) FILTER (is_active) AS active_rows,
       coalesce(sum(balance), 0) AS account_balance
FROM customer_profile JOIN customer_radar USING (customer_id) LEFT JOIN account_breakdown USING (customer_id)
GROUP BY ALL
