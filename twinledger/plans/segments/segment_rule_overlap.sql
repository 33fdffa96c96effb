-- uses: dated_segments
SELECT rule.priority AS rule_priority, final_segmentation_priority, count(*) AS customers, sum(t) AS total_value
FROM (SELECT *, unnest(satisfied) AS rule FROM dated_segments)
WHERE rule.priority < 20
GROUP BY 1, 2
