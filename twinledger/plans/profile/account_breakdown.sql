-- uses: register, account_totals, today
SELECT customer_id, book, account_no, product_code, product_name, product_group, open_date, close_date, maturity_date,
       coalesce(close_date > (FROM today), close_date IS NULL) AS is_active,
       amount IS NOT NULL AS in_snapshot, coalesce(amount, 0) AS balance
FROM register
JOIN customers USING (customer_id)
LEFT JOIN products USING (product_code)
LEFT JOIN account_totals USING (book, account_no)
