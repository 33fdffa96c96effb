-- uses: ledger
WITH last_rows AS (
    SELECT *, date_trunc(grain, snapshot_date)::DATE AS period
    FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM ledger)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY book, grain, date_trunc(grain, snapshot_date))
),
periods AS (
    SELECT grain, period,
           sum(coalesce(balance, 0)) FILTER (book = 'deposit') AS deposits,
           sum(coalesce(balance, 0)) FILTER (book = 'loan') AS loans,
           deposits - loans AS gap
    FROM last_rows GROUP BY grain, period
)
SELECT *, coalesce(sign(gap) * (SELECT sign(arg_max(e.gap, e.period)) FROM periods e
                                WHERE e.grain = p.grain AND e.period < p.period AND e.gap <> 0) < 0, false) AS crossover
FROM periods p
