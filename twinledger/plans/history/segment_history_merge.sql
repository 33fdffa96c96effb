-- uses: closing_dates as days, dated_segments
WITH runs AS (
    SELECT customer_id, day, final_segmentation_priority,
           lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
           row_number() OVER (PARTITION BY customer_id ORDER BY day)
               - row_number() OVER (PARTITION BY customer_id, final_segmentation_priority ORDER BY day) AS run
    FROM dated_segments
)
SELECT customer_id, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to, final_segmentation_priority,
       count(*) AS closings, valid_to IS NULL AS is_current
FROM runs
GROUP BY customer_id, final_segmentation_priority, run
