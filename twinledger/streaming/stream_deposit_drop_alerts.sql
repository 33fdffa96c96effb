WITH daily AS (
    SELECT account_no, snapshot_date, sum(coalesce(balance, 0)) AS balance FROM deposit_balances GROUP BY 1, 2
)
SELECT later.account_no, later.snapshot_date, was.snapshot_date AS previous_date, was.balance AS previous_balance,
       later.balance, (later.balance - was.balance) / was.balance AS balance_change
FROM daily later ASOF JOIN daily was ON was.account_no = later.account_no AND was.snapshot_date < later.snapshot_date
WHERE was.balance >= 10_000_000_000 AND 10 * later.balance <= 9 * was.balance
