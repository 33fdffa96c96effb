-- Every reported account on every date of its book, grouped by the last date on which it had a row.
-- uses: ledger, register
WITH totals AS (
    SELECT book, account_no, snapshot_date AS day, sum(coalesce(balance, 0)) AS amount FROM ledger GROUP BY ALL
),
grid AS (
    SELECT book, account_no, day, amount,
           max(if(amount IS NULL, NULL, day)) OVER so_far AS last_seen,
           last(amount IGNORE NULLS) OVER so_far AS last_balance,
           min(if(amount IS NULL, NULL, day)) OVER (PARTITION BY book, account_no ORDER BY day DESC) AS resumed_on
    FROM (SELECT DISTINCT book, account_no FROM totals)
    JOIN (SELECT DISTINCT book, day FROM totals) USING (book)
    LEFT JOIN totals USING (book, account_no, day)
    WINDOW so_far AS (PARTITION BY book, account_no ORDER BY day)
)
SELECT book, account_no, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_dates,
       last_balance, resumed_on
FROM grid g
WHERE amount IS NULL AND last_seen IS NOT NULL AND EXISTS (
    FROM register r WHERE r.book = g.book AND r.account_no = g.account_no AND coalesce(close_date > g.day, true))
GROUP BY book, account_no, last_seen, last_balance, resumed_on
