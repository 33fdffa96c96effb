-- uses: dated_segments
SELECT customer_id, final_segmentation_priority, final_segmentation FROM dated_segments
