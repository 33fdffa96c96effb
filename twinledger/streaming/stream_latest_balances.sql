-- uses: ledger
SELECT book, account_no, line_no, snapshot_date, loaded_at, balance, debt_group
FROM ledger
QUALIFY row_number() OVER (
    PARTITION BY book, account_no, line_no
    ORDER BY snapshot_date DESC, loaded_at DESC, balance DESC NULLS LAST, debt_group DESC NULLS LAST) = 1
