-- The features of everyone in the master or the registers, for each of `days` and `loads`, from
-- every pairing of an account row with a balance row.
-- uses: register, ledger, today as days, full_load as loads
SELECT day, with_late_rows, customer_id,
       coalesce(sum(balance) FILTER (r.book = 'deposit'), 0) AS current_deposit_balance,
       coalesce(sum(avg_balance_quarter) FILTER (r.book = 'deposit'), 0) AS avg_deposit_balance_90d,
       coalesce(sum(avg_balance_year) FILTER (r.book = 'deposit'), 0) AS avg_deposit_balance_365d,
       coalesce(sum(balance) FILTER (r.book = 'loan'), 0) AS current_loan_balance,
       coalesce(sum(avg_balance_quarter) FILTER (r.book = 'loan'), 0) AS avg_loan_balance_90d,
       coalesce(sum(avg_balance_year) FILTER (r.book = 'loan'), 0) AS avg_loan_balance_365d,
       count(DISTINCT b.account_no) FILTER (r.book = 'deposit') AS num_deposit_accounts,
       count(DISTINCT b.account_no) FILTER (r.book = 'loan') AS num_loan_accounts,
       coalesce(max(coalesce(debt_group, 0)) FILTER (r.book = 'loan'), 0) AS worst_debt_group,
       (count(*) FILTER (b.book = 'loan') > 0)::INT AS have_borrowed,
       count(DISTINCT product_code) FILTER (b.book IS NOT NULL) AS num_products,
       count(DISTINCT product_group) FILTER (b.book IS NOT NULL) AS num_product_group,
       min(started) AS first_relationship_date,
       coalesce(day - min(started), 0)::INT AS relationship_tenure_days,
       count(DISTINCT r.book || r.account_no) FILTER (close_date IS NULL OR close_date > day) AS num_active_accounts,
       count(DISTINCT r.book || r.account_no) FILTER (day - close_date BETWEEN 0 AND 89) AS num_closed_accounts_90d,
       (count(*) FILTER (b.book = 'loan' AND product_code NOT IN (5501, 5502, 5528, 6000, 6300)) > 0)::INT
           AS has_collateral_loan
FROM (FROM register UNION ALL BY NAME SELECT customer_id FROM customers) r
JOIN days ON true
JOIN loads ON true
LEFT JOIN ledger b ON b.book = r.book AND b.account_no = r.account_no AND b.snapshot_date = day
                  AND with_late_rows >= (loaded_at::DATE - snapshot_date > 1)
LEFT JOIN products USING (product_code)
GROUP BY day, with_late_rows, customer_id
