-- uses: dated_segments
SELECT customer_id, manager_id, final_segmentation_priority, risk_flag, risk_score, worst_debt_group,
       has_collateral_loan, l AS exposure
FROM dated_segments
WHERE final_segmentation_priority > 5 AND l > 0 AND NOT low
