-- uses: dated_segments
SELECT customer_id, num_products, num_product_group, product_segment FROM dated_segments
