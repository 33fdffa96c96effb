-- uses: dated_segments
SELECT department, count(*) AS customers, sum(num_active_accounts)::BIGINT AS active_accounts,
       count(*) / sum(count(*)) OVER () AS share
FROM dated_segments LEFT JOIN managers USING (manager_id)
WHERE final_segmentation_priority IN (11, 18)
GROUP BY 1
