-- uses: relationship_spans
WITH months AS (
    SELECT tier_code, tenure_month,
           (SELECT count(*) FROM relationship_spans other
            WHERE other.tier_code IS NOT DISTINCT FROM s.tier_code AND other.tenure_month >= s.tenure_month) AS reached,
           count(*) FILTER (gone) AS leavers, count(*) FILTER (NOT gone) AS stayers
    FROM relationship_spans s
    GROUP BY tier_code, tenure_month
)
SELECT *, product(1 - leavers / reached) OVER (PARTITION BY tier_code ORDER BY tenure_month) AS survival
FROM months
