SELECT snapshot_date, worst_debt_group, count(DISTINCT customer_id) AS customers, sum(coalesce(balance, 0)) AS exposure
FROM (
    SELECT *, max(coalesce(debt_group, 0)) OVER (PARTITION BY customer_id, snapshot_date) AS worst_debt_group
    FROM loan_accounts JOIN loan_balances USING (account_no)
    WHERE customer_id IS NOT NULL
)
GROUP BY ALL
