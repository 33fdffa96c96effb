-- uses: register, ledger, closing_dates
WITH held AS (
    SELECT snapshot_date, product_code, list(DISTINCT customer_id) AS holders
    FROM register JOIN ledger USING (book, account_no) JOIN closing_dates ON day = snapshot_date
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT snapshot_date, a.product_code AS product_a, b.product_code AS product_b,
       len(list_intersect(a.holders, b.holders)) AS both_holders
FROM held a JOIN held b USING (snapshot_date)
WHERE a.product_code < b.product_code
