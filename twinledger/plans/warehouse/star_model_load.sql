-- uses: register, ledger
WITH owners AS (
    SELECT book, account_no, customer_id, b.branch_id, p.product_code
    FROM register r
    JOIN customers c USING (customer_id)
    LEFT JOIN branches b ON b.branch_id = c.branch_id
    LEFT JOIN products p ON p.product_code = r.product_code
    QUALIFY row_number() OVER (PARTITION BY book, account_no ORDER BY customer_id, r.product_code NULLS LAST) = 1
)
SELECT snapshot_date, book, account_no, customer_id, branch_id, product_code,
       sum(coalesce(balance, 0)) AS balance, max(debt_group) AS debt_group
FROM ledger LEFT JOIN owners USING (book, account_no)
GROUP BY ALL
