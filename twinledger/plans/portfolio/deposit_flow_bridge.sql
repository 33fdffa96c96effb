-- uses: month_end_balances
WITH steps AS (
    SELECT snapshot_date AS from_date, next_date AS to_date FROM month_ends
    WHERE book = 'deposit' AND next_date IS NOT NULL
),
deposits AS (FROM month_end_balances WHERE book = 'deposit'),
earlier AS (SELECT steps.*, account_no, balance AS was FROM steps JOIN deposits ON snapshot_date = from_date),
later AS (SELECT steps.*, account_no, balance AS now FROM steps JOIN deposits ON snapshot_date = to_date)
SELECT to_date, from_date, sum(was) AS opening,
       sum(if(was IS NULL, now, 0)) AS gained,
       sum(greatest(now - was, 0)) AS increase,
       sum(greatest(was - now, 0)) AS decrease,
       sum(if(now IS NULL, was, 0)) AS lost,
       sum(now) AS closing
FROM earlier FULL JOIN later USING (from_date, to_date, account_no)
GROUP BY ALL
