-- uses: published_dates as days, dated_segments
WITH acted AS (
    SELECT *, CASE WHEN final_segmentation_priority = 6 THEN 'retention'
                   WHEN final_segmentation_priority IN (7, 9, 10) THEN 'expansion'
                   WHEN final_segmentation_priority IN (11, 18) THEN 'activation' END AS action
    FROM dated_segments
)
SELECT a.customer_id, a.manager_id, a.day AS from_date, b.day AS to_date,
       a.final_segmentation_priority AS from_priority, b.final_segmentation_priority AS to_priority,
       a.action AS from_action, b.action AS to_action,
       CASE WHEN a.action IS NULL AND b.action IS NOT NULL THEN 'open'
            WHEN a.action IS NOT NULL AND b.action IS NULL THEN 'withdraw'
            WHEN a.action <> b.action THEN 'replace'
            ELSE 'inform' END AS task,
       concat_ws(',',
                 if(a.worst_debt_group <> b.worst_debt_group, 'worst_debt_group', NULL),
                 if(a.value_segment <> b.value_segment, 'value_segment', NULL),
                 if(a.relationship_segment <> b.relationship_segment, 'relationship_segment', NULL),
                 if(a.product_segment <> b.product_segment, 'product_segment', NULL),
                 if(a.life_cycle_segment <> b.life_cycle_segment, 'life_cycle_segment', NULL),
                 if(a.risk_flag <> b.risk_flag, 'risk_flag', NULL),
                 if(a.value_flag <> b.value_flag, 'value_flag', NULL),
                 if(a.risk_segment <> b.risk_segment, 'risk_segment', NULL),
                 if(a.has_collateral_loan <> b.has_collateral_loan, 'has_collateral_loan', NULL)) AS changed,
       b.total_relationship_value - a.total_relationship_value AS value_change
FROM acted a JOIN acted b ON b.customer_id = a.customer_id AND b.day > a.day
WHERE a.final_segmentation_priority <> b.final_segmentation_priority
