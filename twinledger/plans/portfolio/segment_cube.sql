-- uses: dated_segments
SELECT grouping(branch_id, manager_id, tier_code, final_segmentation_priority)::INT AS rolled_up,
       branch_id, manager_id, tier_code, final_segmentation_priority,
       count(*) AS customers, count(*) FILTER (final_segmentation_priority <= 5) AS at_risk_customers,
       sum(current_deposit_balance) AS deposits, sum(current_loan_balance) AS loans
FROM dated_segments
GROUP BY CUBE (branch_id, manager_id, tier_code, final_segmentation_priority)
HAVING count(*) > 0
