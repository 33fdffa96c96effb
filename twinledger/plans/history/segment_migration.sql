-- uses: migration_dates as days, dated_segments
SELECT was.final_segmentation_priority AS from_priority, later.final_segmentation_priority AS to_priority,
       was.day AS from_date, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY was.final_segmentation_priority) AS share,
       sum(later.t - was.t) AS value_change
FROM dated_segments was JOIN dated_segments later ON later.customer_id = was.customer_id AND later.day > was.day
GROUP BY 1, 2, 3
