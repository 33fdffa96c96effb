-- uses: customer_base, register, today
SELECT customer_id, tier_code, num_active_accounts = 0 AS gone,
       (greatest(if(gone, last_closing, day) - first_relationship_date, 0) // 30)::INT AS tenure_month
FROM customer_base
JOIN (SELECT customer_id, max(close_date) AS last_closing FROM register GROUP BY ALL) USING (customer_id)
JOIN today ON first_relationship_date <= day
