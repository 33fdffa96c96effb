-- Whom deposit_attrition_model scores, and what became of them.
-- uses: test_period
SELECT customer_id,
       2 * coalesce(sum(balance) FILTER (snapshot_date = last_closing), 0)
           < sum(balance) FILTER (snapshot_date = cutoff) AS withdrew
FROM customers JOIN deposit_accounts USING (customer_id) JOIN deposit_balances USING (account_no)
JOIN test_period ON snapshot_date IN (cutoff, last_closing)
GROUP BY customer_id
HAVING sum(balance) FILTER (snapshot_date = cutoff) > 0
