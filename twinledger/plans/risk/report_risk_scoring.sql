-- uses: dated_segments, risk_score_box
SELECT customer_id, s.tier_code, risk_score,
       if(risk_score IS NULL, NULL,
          (rank() OVER (PARTITION BY s.tier_code ORDER BY risk_score NULLS LAST) - 1
           + count(*) OVER (PARTITION BY s.tier_code, risk_score) / 2) / n) AS tier_percentile,
       risk_score NOT BETWEEN whisker_low AND whisker_high AS score_outlier,
       worst_debt_group, risk_flag, risk_segment, final_segmentation_priority <= 5 AS at_risk
FROM dated_segments s LEFT JOIN risk_score_box b ON b.tier_code IS NOT DISTINCT FROM s.tier_code
