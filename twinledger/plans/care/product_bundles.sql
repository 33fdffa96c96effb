-- uses: product_holdings
WITH RECURSIVE held AS (
    SELECT product_code, list(customer_id) AS owners FROM product_holdings WHERE customer_id IS NOT NULL GROUP BY 1
),
everyone AS (SELECT count(DISTINCT customer_id) FROM product_holdings),
grown(codes, owners) AS (
    SELECT [product_code], owners FROM held
    UNION ALL
    SELECT list_append(codes, product_code), list_intersect(grown.owners, held.owners) AS shared
    FROM grown JOIN held ON product_code > codes[-1]
    WHERE len(shared) >= 5 AND len(shared) * 500 >= (FROM everyone)
)
SELECT array_to_string(codes, ',') AS products, len(codes)::INT AS bundle_size, len(owners) AS holders,
       len(owners) / (FROM everyone) AS support
FROM grown WHERE len(codes) > 1
