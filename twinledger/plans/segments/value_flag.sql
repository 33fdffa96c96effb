-- uses: dated_segments
SELECT customer_id, total_relationship_value, value_flag FROM dated_segments
