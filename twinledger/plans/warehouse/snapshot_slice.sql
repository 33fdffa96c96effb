-- uses: ledger, today
SELECT book, snapshot_date, account_no, line_no, balance, avg_balance_quarter, avg_balance_year, debt_group
FROM ledger JOIN today ON snapshot_date = day
