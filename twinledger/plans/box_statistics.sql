-- Box and whiskers of each `grp` in `scores`.
WITH boxed AS (
    SELECT *, quantile_cont(score::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY grp) AS box
    FROM scores WHERE score IS NOT NULL
),
fenced AS (
    SELECT *, box[1] AS q1, box[2] AS median, box[3] AS q3,
           score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxed
)
SELECT grp, count(*) AS n, min(score) AS lowest, q1, median, q3, max(score) AS highest,
       min(score) FILTER (inside) AS whisker_low, max(score) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers, (q3 + q1 - 2 * median) / nullif(q3 - q1, 0) AS skew
FROM fenced
GROUP BY grp, q1, median, q3
