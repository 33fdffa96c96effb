-- uses: customer_base
WITH measures AS (
    SELECT customer_id, unnest(range(5)) AS axis,
           unnest([current_deposit_balance, current_loan_balance, num_products,
                   relationship_tenure_days, risk_score]) AS x
    FROM customer_base
),
scaled AS (
    SELECT *, (x - min(x) OVER alike) / coalesce(nullif(max(x) OVER alike - min(x) OVER alike, 0), 1) AS position
    FROM measures WINDOW alike AS (PARTITION BY axis)
)
SELECT customer_id, axes[1] AS deposit_axis, axes[2] AS loan_axis, axes[3] AS product_axis,
       axes[4] AS tenure_axis, axes[5] AS score_axis
FROM (SELECT customer_id, list(position ORDER BY axis) AS axes FROM scaled GROUP BY customer_id)
