-- uses: closing_dates as days, dated_segments, register, ledger
WITH reports AS (
    SELECT DISTINCT customer_id, snapshot_date, product_code, debt_group FROM register JOIN ledger USING (book, account_no)
),
followed AS (
    SELECT *, lead(day, 3) OVER onwards AS to_date, lead(d, 3) OVER onwards AS later_deposits
    FROM dated_segments
    WINDOW onwards AS (PARTITION BY customer_id ORDER BY day)
),
judged AS (
    SELECT *, num_loan_accounts > 0 AND worst_debt_group < 3 AS sound,
           EXISTS (FROM reports r WHERE r.customer_id = f.customer_id AND debt_group >= 3
                                    AND snapshot_date > f.day AND snapshot_date <= f.to_date) AS bad,
           EXISTS (SELECT product_code FROM reports r
                   WHERE r.customer_id = f.customer_id AND snapshot_date = f.to_date AND product_code IS NOT NULL
                   EXCEPT
                   SELECT product_code FROM reports r
                   WHERE r.customer_id = f.customer_id AND snapshot_date = f.day) AS took
    FROM followed f
    WHERE to_date IS NOT NULL
)
SELECT day AS from_date, final_segmentation_priority, to_date, count(*) AS customers,
       count(*) FILTER (sound) AS sound_borrowers, count(*) FILTER (sound AND bad) AS went_bad,
       count(*) FILTER (d > 0) AS depositors, count(*) FILTER (d > 0 AND 2 * later_deposits < d) AS withdrew,
       count(*) FILTER (took) AS took_product
FROM judged
GROUP BY day, final_segmentation_priority, to_date
