-- The counts that approx_funded_customers estimates.
-- uses: register, ledger
SELECT grain, date_trunc(grain, snapshot_date)::DATE AS period, if(grouping(branch_id) = 1, 'bank', 'branch') AS scope,
       branch_id, count(DISTINCT customer_id) AS funded_customers
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM ledger WHERE balance > 0)
JOIN register USING (book, account_no)
JOIN customers USING (customer_id)
GROUP BY grain, period, ROLLUP (branch_id)
