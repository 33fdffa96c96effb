SELECT customer_id, account_no, manager_id, min(snapshot_date) AS first_bad_date, max(snapshot_date) AS last_bad_date,
       count(DISTINCT snapshot_date) AS bad_dates, max(debt_group) AS worst_debt_group
FROM loan_balances JOIN loan_accounts USING (account_no) JOIN customers USING (customer_id)
WHERE debt_group >= 3
GROUP BY ALL
