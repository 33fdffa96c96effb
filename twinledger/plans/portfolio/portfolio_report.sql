-- uses: dated_segments, portfolio_kpis, loan_deposit_trend
SELECT 'total' AS panel, 'all' AS label, k.customers, if(k.customers > 0, 1, NULL)::DOUBLE AS share, deposits, loans
FROM portfolio_kpis k
UNION ALL
SELECT panel, label, count(*), count(*) / (SELECT count(*) FROM customers), sum(d), sum(l)
FROM (SELECT d, l, unnest(['segment', 'product', 'activity']) AS panel,
             unnest([final_segmentation, product_segment, life_cycle_segment]) AS label
      FROM dated_segments)
GROUP BY panel, label
UNION ALL
SELECT 'trend', strftime(period, '%Y-%m'), NULL, NULL, deposits, loans FROM loan_deposit_trend WHERE grain = 'month'
