-- uses: care_worklist, cross_sell_white_space, retention_watchlist, activation_score
SELECT w.customer_id, w.manager_id, department, action, total_relationship_value,
       o.product_code AS offer_product, r.next_maturity, a.activation_score
FROM care_worklist w
LEFT JOIN managers USING (manager_id)
JOIN dated_ratios USING (customer_id)
LEFT JOIN cross_sell_white_space o ON o.customer_id = w.customer_id AND action = 'expansion' AND offer_rank = 1
LEFT JOIN retention_watchlist r ON r.customer_id = w.customer_id AND action = 'retention'
LEFT JOIN activation_score a ON a.customer_id = w.customer_id AND action = 'activation'
