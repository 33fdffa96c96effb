-- uses: dated_segments, care_worklist, closing_dates, register, ledger
WITH past AS (
    SELECT c.customer_id, day,
           coalesce(sum(balance) FILTER (b.book = 'deposit'), 0) AS d,
           coalesce(sum(balance) FILTER (b.book = 'loan'), 0) AS l,
           max(coalesce(debt_group, 0)) FILTER (b.book = 'loan') AS worst
    FROM customers c
    JOIN closing_dates ON true
    LEFT JOIN register r ON r.customer_id = c.customer_id
    LEFT JOIN ledger b ON b.book = r.book AND b.account_no = r.account_no AND b.snapshot_date = day
    GROUP BY ALL
),
lines (customer_id, snapshot_date, d, l, panel, label) AS (
    SELECT customer_id, day, d, l, 'total', 'all' FROM dated_segments
    UNION ALL SELECT customer_id, day, d, l, 'segment', final_segmentation FROM dated_segments
    UNION ALL SELECT customer_id, day, d, l, 'product', product_segment FROM dated_segments
    UNION ALL SELECT customer_id, day, d, l, 'activity', life_cycle_segment FROM dated_segments
    UNION ALL SELECT customer_id, day, d, l, 'risk', final_segmentation FROM dated_segments
              WHERE final_segmentation_priority <= 5
    UNION ALL SELECT customer_id, day, d, l, 'care', action FROM dated_segments JOIN care_worklist USING (customer_id)
    UNION ALL SELECT customer_id, day, d, l, 'trend', 'all' FROM past
    UNION ALL SELECT customer_id, day, d, l, 'debt', worst::VARCHAR FROM past WHERE worst IS NOT NULL
),
filters (customer_id, filter_name, filter_value) AS (
    SELECT customer_id, 'branch', branch_id::VARCHAR FROM customers
    UNION ALL SELECT customer_id, 'manager', manager_id::VARCHAR FROM customers
    UNION ALL SELECT customer_id, 'tier', tier_code FROM customers
)
SELECT filter_name, filter_value, panel, snapshot_date, label, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY filter_name, filter_value, panel, snapshot_date) AS share,
       sum(d) AS deposits, sum(l) AS loans
FROM lines JOIN filters USING (customer_id)
GROUP BY filter_name, filter_value, panel, snapshot_date, label
