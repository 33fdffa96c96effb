-- Whom bad_debt_model scores, and what became of them.
-- uses: test_period
SELECT customer_id, count(*) FILTER (snapshot_date > cutoff AND debt_group >= 3) > 0 AS went_bad
FROM customers JOIN loan_accounts USING (customer_id) JOIN loan_balances USING (account_no)
JOIN test_period ON snapshot_date BETWEEN cutoff AND last_closing
GROUP BY customer_id
HAVING max(coalesce(debt_group, 0)) FILTER (snapshot_date = cutoff) < 3
