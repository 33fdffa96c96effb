-- uses: dated_segments
SELECT final_segmentation_priority, final_segmentation, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM dated_segments WHERE final_segmentation_priority <= 5
GROUP BY 1, 2
