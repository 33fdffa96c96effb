SELECT snapshot_date AS day FROM deposit_balances
INTERSECT
SELECT snapshot_date FROM loan_balances
