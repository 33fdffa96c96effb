-- uses: dated_segments
SELECT customer_id, total_relationship_value, value_segment FROM dated_segments
