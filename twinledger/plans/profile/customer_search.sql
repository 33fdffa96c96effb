-- uses: dated_segments
SELECT term, customer_id, customer_name, total_relationship_value, final_segmentation
FROM (SELECT *, unnest(['7000000019', '100%', 'đravên']) AS term FROM dated_segments)
WHERE term = customer_id::VARCHAR OR contains(lower(customer_name), lower(term))
