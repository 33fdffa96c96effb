-- uses: dated_segments
SELECT customer_id, manager_id, action, final_segmentation_priority
FROM dated_segments
JOIN (VALUES (6, 'retention'), (7, 'expansion'), (9, 'expansion'), (10, 'expansion'),
             (11, 'activation'), (18, 'activation'))
     actions(final_segmentation_priority, action) USING (final_segmentation_priority)
