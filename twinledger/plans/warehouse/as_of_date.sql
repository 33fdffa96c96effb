SELECT *, least(latest_deposit_date, latest_loan_date) AS as_of_date
FROM (
    SELECT (SELECT max(snapshot_date) FROM deposit_balances) AS latest_deposit_date,
           (SELECT max(snapshot_date) FROM loan_balances) AS latest_loan_date
)
