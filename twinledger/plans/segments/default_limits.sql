SELECT 'base' AS scenario, 10_000_000_000 AS value_floor, 491 AS safe_score, 3 AS bad_group
