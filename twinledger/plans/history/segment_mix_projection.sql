-- uses: closing_dates as days, dated_segments
WITH RECURSIVE moves AS (
    SELECT final_segmentation_priority AS source,
           lead(final_segmentation_priority) OVER (PARTITION BY customer_id ORDER BY day) AS target
    FROM dated_segments
),
chances AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM moves WHERE target IS NOT NULL GROUP BY 1, 2
),
spread(step, priority, amount) AS (
    SELECT 0, source, count(*)::DOUBLE FROM moves WHERE target IS NULL GROUP BY 2
    UNION ALL
    SELECT step + 1, coalesce(target, priority), sum(amount * coalesce(chance, 1))
    FROM spread LEFT JOIN chances ON source = priority
    WHERE step < 12
    GROUP BY 1, 2
)
SELECT step AS steps_ahead, slot::INT AS final_segmentation_priority,
       sum(if(slot = priority, amount, 0)) AS expected_customers
FROM (SELECT *, unnest(range(1, 21)) AS slot FROM spread)
GROUP BY 1, 2
