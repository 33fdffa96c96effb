-- uses: ledger
SELECT book, date_trunc('hour', loaded_at) AS load_hour, count(*) AS loaded_rows,
       count(*) FILTER (loaded_at::DATE - snapshot_date > 1) AS late_rows, count(*) - count(balance) AS null_balances,
       max(loaded_at::DATE - snapshot_date)::INT AS max_delay_days, min(snapshot_date) AS oldest_snapshot
FROM ledger
GROUP BY 1, 2
