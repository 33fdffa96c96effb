-- uses: customer_profile, customer_radar, account_breakdown, register
SELECT customer_id, customer_name, tier_name, district, age_group, occupation, manager_name, department,
       total_relationship_value, deposit_trend_ratio, loan_trend_ratio, final_segmentation,
       deposit_axis, loan_axis, product_axis, tenure_axis, score_axis,
       book, account_no, product_name, open_date, close_date, maturity_date, is_active, balance
FROM customer_profile JOIN customer_radar USING (customer_id) LEFT JOIN account_breakdown USING (customer_id)
WHERE customer_id IN (
    7000000019, -1, (SELECT min(customer_id) FROM customers), (SELECT max(customer_id) FROM customers),
    (SELECT min(customer_id) FROM customers ANTI JOIN register USING (customer_id)))
