-- The balance rows of both books.
SELECT 'deposit' AS book, * FROM deposit_balances
UNION ALL BY NAME
SELECT 'loan' AS book, * FROM loan_balances
