-- uses: reported_accounts
SELECT DISTINCT customer_id, product_code FROM reported_accounts WHERE product_code IS NOT NULL
