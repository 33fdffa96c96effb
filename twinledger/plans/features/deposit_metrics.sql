-- uses: holder_features
SELECT customer_id, current_deposit_balance, avg_deposit_balance_90d, avg_deposit_balance_365d, num_deposit_accounts
FROM holder_features f SEMI JOIN deposit_accounts a ON a.customer_id IS NOT DISTINCT FROM f.customer_id
