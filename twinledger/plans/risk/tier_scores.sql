SELECT tier_code AS grp, risk_score AS score FROM customers
