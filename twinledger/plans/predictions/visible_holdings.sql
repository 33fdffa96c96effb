-- What next_product_model may learn from, and the product that it must find.
-- uses: reported_accounts
SELECT customer_id, if(len(held) > 1, held[2:], held) AS visible, if(len(held) > 1, held[1], NULL) AS hidden_product
FROM (
    SELECT customer_id, list(product_code ORDER BY opened DESC NULLS LAST, product_code DESC) AS held
    FROM (SELECT customer_id, product_code, max(open_date) AS opened FROM reported_accounts GROUP BY ALL)
    WHERE customer_id IS NOT NULL AND product_code IS NOT NULL
    GROUP BY customer_id
)
