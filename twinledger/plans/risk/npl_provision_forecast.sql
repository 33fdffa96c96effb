-- uses: debt_group_roll_rates, npl_provision, today
WITH RECURSIVE chances AS (
    SELECT from_group, to_group, sum(accounts) / sum(sum(accounts)) OVER (PARTITION BY from_group) AS chance
    FROM debt_group_roll_rates WHERE to_date <= (FROM today)
    GROUP BY 1, 2
),
rolled(months_ahead, debt_group, amount) AS (
    SELECT 0, debt_group, exposure::DOUBLE FROM npl_provision
    UNION ALL
    SELECT months_ahead + 1, if(chance IS NULL, debt_group, to_group), sum(amount * coalesce(chance, 1))
    FROM rolled LEFT JOIN chances ON from_group = debt_group
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT months_ahead::INT AS months_ahead, coalesce(sum(amount), 0) AS exposure,
       coalesce(sum(amount) FILTER (debt_group >= 3), 0) AS npl_exposure, coalesce(sum(amount * rate), 0) AS provision
FROM range(13) months(months_ahead) LEFT JOIN (FROM rolled JOIN provision_rates USING (debt_group)) USING (months_ahead)
GROUP BY 1
