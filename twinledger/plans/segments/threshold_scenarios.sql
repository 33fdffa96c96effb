-- uses: scenario_limits as limits, dated_segments
SELECT s.scenario, s.final_segmentation_priority, count(*) AS customers,
       count(*) FILTER (s.final_segmentation_priority <> b.final_segmentation_priority) AS moved_in,
       sum(s.total_relationship_value) AS total_value
FROM dated_segments s JOIN dated_segments b ON b.customer_id = s.customer_id AND b.scenario = 'base'
GROUP BY ALL
