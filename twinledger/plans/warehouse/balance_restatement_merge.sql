-- uses: ledger
WITH versions AS (
    SELECT *, 1 = row_number() OVER (
               PARTITION BY book, snapshot_date, account_no, line_no
               ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST,
                        avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS wins
    FROM ledger
)
SELECT book, snapshot_date, count(*) AS received_rows, count(*) FILTER (wins) AS stored_lines,
       sum(coalesce(balance, 0)) FILTER (wins) AS balance,
       sum(coalesce(avg_balance_quarter, 0)) FILTER (wins) AS avg_balance_quarter,
       sum(coalesce(avg_balance_year, 0)) FILTER (wins) AS avg_balance_year,
       -coalesce(sum(balance) FILTER (NOT wins), 0) AS correction
FROM versions
GROUP BY book, snapshot_date
