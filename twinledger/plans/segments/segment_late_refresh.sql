-- uses: nightly_and_full_loads as loads, dated_segments
SELECT customer_id,
       EXISTS (FROM register r JOIN ledger USING (book, account_no)
               WHERE r.customer_id = later.customer_id AND snapshot_date = later.day
                 AND loaded_at::DATE - snapshot_date > 1) AS refreshed,
       nightly.total_relationship_value AS first_value, nightly.final_segmentation_priority AS first_priority,
       later.total_relationship_value, later.final_segmentation_priority
FROM dated_segments nightly JOIN dated_segments later USING (customer_id)
WHERE later.with_late_rows AND NOT nightly.with_late_rows
