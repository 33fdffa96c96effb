-- uses: relationship_survival
SELECT s.customer_id, s.tier_code, s.tenure_month, 1 - coalesce(product(1 - leavers / reached), 1) AS leaving_risk
FROM relationship_spans s
LEFT JOIN relationship_survival later
       ON later.tier_code IS NOT DISTINCT FROM s.tier_code AND later.tenure_month - s.tenure_month BETWEEN 1 AND 12
WHERE NOT gone
GROUP BY s.customer_id, s.tier_code, s.tenure_month
