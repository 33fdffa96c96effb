-- uses: dated_segments
SELECT final_segmentation_priority, final_segmentation, count(*) AS customers,
       count(*) / (SELECT count(*) FROM customers) AS share, sum(total_relationship_value) AS total_value
FROM dated_segments
GROUP BY 1, 2
