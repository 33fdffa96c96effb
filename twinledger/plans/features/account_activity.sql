-- uses: holder_features
SELECT customer_id, num_active_accounts, num_closed_accounts_90d
FROM holder_features f SEMI JOIN register r ON r.customer_id IS NOT DISTINCT FROM f.customer_id
