-- uses: month_end_balances
SELECT was.snapshot_date AS from_date, was.debt_group AS from_group, later.debt_group AS to_group, next_date AS to_date,
       count(*) AS accounts, sum(was.balance) AS exposure,
       count(*) / sum(count(*)) OVER (PARTITION BY was.snapshot_date, was.debt_group) AS roll_rate
FROM month_end_balances was
JOIN month_ends USING (book, snapshot_date)
LEFT JOIN month_end_balances later
       ON later.book = was.book AND later.account_no = was.account_no AND later.snapshot_date = next_date
WHERE was.book = 'loan' AND next_date IS NOT NULL
GROUP BY 1, 2, 3, 4
