-- uses: default_limits
FROM default_limits
UNION ALL SELECT * REPLACE ('value_5b' AS scenario, 5_000_000_000 AS value_floor) FROM default_limits
UNION ALL SELECT * REPLACE ('score_550' AS scenario, 550 AS safe_score) FROM default_limits
UNION ALL SELECT * REPLACE ('debt_2' AS scenario, 2 AS bad_group) FROM default_limits
