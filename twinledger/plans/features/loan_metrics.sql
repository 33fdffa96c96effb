-- uses: holder_features
SELECT f.customer_id, current_loan_balance, avg_loan_balance_90d, avg_loan_balance_365d, num_loan_accounts,
       count(DISTINCT account_no) AS num_historical_loan_accounts, worst_debt_group
FROM holder_features f JOIN loan_accounts a ON a.customer_id IS NOT DISTINCT FROM f.customer_id
GROUP BY ALL
