-- uses: register, today
SELECT customer_id, min(started) AS first_relationship_date,
       ((FROM today) - min(started))::INT AS relationship_tenure_days
FROM register WHERE started IS NOT NULL
GROUP BY customer_id
