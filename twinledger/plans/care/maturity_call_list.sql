-- uses: maturing_rows, account_totals, dated_segments, retention_watchlist, today
WITH firsts AS (
    SELECT * FROM maturing_rows
    QUALIFY row_number() OVER (
        PARTITION BY book, account_no, customer_id ORDER BY maturity_date, product_code NULLS LAST) = 1
)
SELECT book, account_no, f.customer_id, s.manager_id, manager_name, product_code, product_name, maturity_date,
       (maturity_date - (SELECT day FROM today))::INT AS days_left, coalesce(amount, 0) AS balance,
       final_segmentation, w.customer_id IS NOT NULL AS on_watchlist
FROM firsts f
LEFT JOIN account_totals USING (book, account_no)
LEFT JOIN products USING (product_code)
LEFT JOIN dated_segments s ON s.customer_id = f.customer_id
LEFT JOIN managers m ON m.manager_id = s.manager_id
LEFT JOIN retention_watchlist w ON w.customer_id = f.customer_id
