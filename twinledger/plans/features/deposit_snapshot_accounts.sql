-- uses: reported_accounts
SELECT DISTINCT customer_id, account_no, product_code, open_date, close_date
FROM reported_accounts WHERE book = 'deposit'
