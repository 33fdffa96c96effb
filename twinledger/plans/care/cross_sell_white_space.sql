-- uses: cross_sell_matrix
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY max(overlap) DESC, col_product))::INT AS offer_rank,
       col_product AS product_code, max(overlap) AS overlap
FROM product_holdings h JOIN cross_sell_matrix ON row_product = h.product_code
WHERE customer_id IS NOT NULL AND both_holders > 0
  AND NOT EXISTS (FROM product_holdings own WHERE own.customer_id = h.customer_id AND own.product_code = col_product)
GROUP BY customer_id, col_product
QUALIFY offer_rank <= 3
