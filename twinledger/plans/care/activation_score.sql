-- uses: dated_segments
SELECT customer_id,
       (10 * least(num_active_accounts, 4) + 6 * least(age // 365, 5) + if(low, 30, 0))::INT AS activation_score
FROM dated_segments WHERE final_segmentation_priority IN (11, 18)
