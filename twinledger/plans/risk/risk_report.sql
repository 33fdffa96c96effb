-- uses: dated_segments, risk_score_box, provision_rates
SELECT customer_id, final_segmentation_priority, s.tier_code, risk_score, worst_debt_group, has_collateral_loan,
       l AS exposure, l * rate AS provision, risk_score NOT BETWEEN whisker_low AND whisker_high AS score_outlier,
       (SELECT min(snapshot_date) FROM loan_accounts a JOIN loan_balances f USING (account_no)
        WHERE a.customer_id = s.customer_id AND f.debt_group >= 3 AND snapshot_date <= s.day) AS first_bad_date
FROM dated_segments s
JOIN provision_rates ON debt_group = worst_debt_group
LEFT JOIN risk_score_box b ON b.tier_code IS NOT DISTINCT FROM s.tier_code
WHERE final_segmentation_priority <= 5
