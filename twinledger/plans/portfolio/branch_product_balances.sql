-- uses: register, snapshot_slice
SELECT branch_id, book, product_group, branch_name, sum(coalesce(balance, 0)) AS balance,
       count(DISTINCT account_no) AS accounts, count(DISTINCT customer_id) AS customers
FROM register
JOIN snapshot_slice USING (book, account_no)
JOIN customers USING (customer_id)
LEFT JOIN products USING (product_code)
LEFT JOIN branches USING (branch_id)
GROUP BY ALL
