-- uses: product_holdings
WITH held AS (
    SELECT product_code, list(customer_id) AS holders FROM product_holdings WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT a.product_code AS row_product, b.product_code AS col_product,
       len(list_intersect(a.holders, b.holders)) AS both_holders, len(a.holders) AS row_holders,
       both_holders / row_holders AS overlap
FROM held a JOIN held b ON true
