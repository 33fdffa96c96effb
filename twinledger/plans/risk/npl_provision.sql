-- uses: snapshot_slice, provision_rates
SELECT debt_group, debt_group >= 3 AS is_npl, exposure,
       exposure / nullif(sum(exposure) OVER (), 0) AS share, exposure * rate AS provision
FROM (
    SELECT coalesce(debt_group, 0) AS debt_group, sum(coalesce(balance, 0)) AS exposure
    FROM snapshot_slice WHERE book = 'loan' GROUP BY 1
) JOIN provision_rates USING (debt_group)
