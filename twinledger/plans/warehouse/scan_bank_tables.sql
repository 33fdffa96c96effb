WITH filled AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'deposit_accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM deposit_accounts
    UNION ALL BY NAME
    SELECT 'loan_accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM loan_accounts
    UNION ALL BY NAME
    SELECT 'deposit_balances' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM deposit_balances
    UNION ALL BY NAME
    SELECT 'loan_balances' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM loan_balances
)
SELECT table_name, column_name, row_count, row_count - non_null AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null)
