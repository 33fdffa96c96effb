-- uses: register, ledger
WITH books(book) AS (VALUES ('deposit'), ('loan')),
account_rows AS (SELECT *, count(*) OVER (PARTITION BY book, account_no) AS alike FROM register),
balance_rows AS (
    SELECT *,
           count(*) OVER (PARTITION BY book, snapshot_date, account_no, line_no) AS alike,
           EXISTS (FROM register r WHERE r.book = l.book AND r.account_no = l.account_no) AS registered
    FROM ledger l
),
failures AS (
    SELECT 'customers' AS table_name, count(*) AS checked_rows,
           count(branch_id) FILTER (branch_id NOT IN (SELECT branch_id FROM branches)) AS unknown_branch,
           count(manager_id) FILTER (manager_id NOT IN (SELECT manager_id FROM managers)) AS unknown_manager
    FROM customers
    UNION ALL BY NAME
    SELECT book || '_accounts' AS table_name, count(account_no) AS checked_rows,
           count(*) FILTER (alike > 1) AS repeated_account,
           count(account_no) - count(*) FILTER (customer_id IN (SELECT customer_id FROM customers)) AS no_customer,
           count(account_no) - count(*) FILTER (product_code IN (SELECT product_code FROM products)) AS no_product,
           count(account_no) - count(open_date) AS no_open_date,
           count(*) FILTER (close_date < open_date) AS closed_before_open
    FROM books LEFT JOIN account_rows USING (book) GROUP BY book
    UNION ALL BY NAME
    SELECT book || '_balances' AS table_name, count(account_no) AS checked_rows,
           count(*) FILTER (alike > 1) AS repeated_line,
           count(*) FILTER (NOT registered) AS no_account,
           count(account_no) - count(balance + avg_balance_quarter + avg_balance_year) AS null_amount,
           count(*) FILTER (balance < 0) AS negative_balance,
           if(book = 'loan', count(account_no) - count(*) FILTER (debt_group BETWEEN 1 AND 5), NULL)
               AS invalid_debt_group
    FROM books LEFT JOIN balance_rows USING (book) GROUP BY book
)
SELECT table_name, check_name, checked_rows, failed_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME check_name VALUE failed_rows)
