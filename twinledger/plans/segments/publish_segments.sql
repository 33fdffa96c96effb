-- uses: customer_segments
SELECT * FROM customer_segments
