-- uses: ledger
SELECT book, snapshot_date, count(*) AS reports, coalesce(sum(balance), 0) AS balance,
       coalesce(sum(balance) FILTER (debt_group >= 3), 0) AS npl_balance
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ledger)
GROUP BY 1, 2
