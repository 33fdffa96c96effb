-- Each account on the month ends of its own book.
-- uses: ledger, month_ends
SELECT book, account_no, snapshot_date,
       sum(coalesce(balance, 0)) AS balance,
       max(coalesce(debt_group, 0)) AS debt_group
FROM ledger SEMI JOIN month_ends USING (book, snapshot_date)
GROUP BY ALL
