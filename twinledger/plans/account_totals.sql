-- uses: snapshot_slice
SELECT book, account_no, sum(coalesce(balance, 0)) AS amount, max(coalesce(debt_group, 0)) AS worst
FROM snapshot_slice
GROUP BY ALL
