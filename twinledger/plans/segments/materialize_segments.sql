-- uses: published_dates as days, dated_segments
SELECT day AS as_of_date, customer_id, total_relationship_value, final_segmentation_priority, final_segmentation
FROM dated_segments
