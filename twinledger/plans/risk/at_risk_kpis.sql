-- uses: dated_segments
SELECT count(*) AS at_risk_customers, coalesce(sum(l), 0) AS at_risk_exposure,
       count(*) FILTER (final_segmentation_priority = 1) AS provision_customers,
       coalesce(sum(l) FILTER (final_segmentation_priority = 1), 0) AS provision_exposure,
       count(*) FILTER (has_collateral_loan = 1) AS collateral_customers,
       coalesce(sum(l * has_collateral_loan), 0) AS collateral_exposure
FROM dated_segments WHERE final_segmentation_priority <= 5
