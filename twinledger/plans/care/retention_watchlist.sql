-- uses: dated_ratios, maturing_rows
SELECT customer_id, (avg_deposit_balance_90d - avg_deposit_balance_365d) / avg_deposit_balance_365d AS deposit_change,
       min(maturity_date) AS next_maturity, count(DISTINCT account_no) AS maturing_accounts
FROM dated_ratios JOIN maturing_rows USING (customer_id)
WHERE book = 'deposit' AND total_relationship_value >= 10_000_000_000
  AND avg_deposit_balance_365d > greatest(avg_deposit_balance_90d, 0)
GROUP BY 1, 2
