-- The account rows of both books.
SELECT 'deposit' AS book, *, open_date AS started FROM deposit_accounts
UNION ALL BY NAME
SELECT 'loan' AS book, *, coalesce(first_disbursement_date, open_date) AS started FROM loan_accounts
