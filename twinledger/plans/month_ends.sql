-- uses: ledger
SELECT book, max(snapshot_date) AS snapshot_date,
       lead(max(snapshot_date)) OVER (PARTITION BY book ORDER BY max(snapshot_date)) AS next_date
FROM ledger
GROUP BY book, year(snapshot_date), month(snapshot_date)
