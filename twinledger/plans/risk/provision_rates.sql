SELECT debt_group, [0, 0.05, 0.20, 0.50, 1][least(greatest(debt_group, 1), 5)]::DECIMAL(3, 2) AS rate
FROM (SELECT debt_group FROM loan_balances WHERE debt_group IS NOT NULL UNION SELECT 0)
