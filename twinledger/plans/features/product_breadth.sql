-- uses: product_holdings
SELECT customer_id, count(*) AS num_products, count(DISTINCT product_group) AS num_product_group
FROM product_holdings LEFT JOIN products USING (product_code)
GROUP BY ALL
