-- uses: dated_segments
SELECT basis, label, count(*) AS customers, count(*) / (SELECT count(*) FROM customers) AS share
FROM (
    SELECT 'life_cycle' AS basis, life_cycle_segment AS label FROM dated_segments
    UNION ALL
    SELECT 'status', lower(rtrim(status, ' ')) FROM customers
)
GROUP BY 1, 2
