-- uses: activation_score
SELECT department AS grp, a.activation_score AS score
FROM activation_score a JOIN customers USING (customer_id) LEFT JOIN managers USING (manager_id)
