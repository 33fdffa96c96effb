-- uses: holder_features
SELECT customer_id, has_collateral_loan FROM holder_features WHERE num_loan_accounts > 0
