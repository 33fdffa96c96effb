-- uses: today, common_dates
FROM today
UNION ALL
(SELECT day FROM common_dates WHERE day < date_trunc('month', (FROM today)) ORDER BY day DESC LIMIT 1)
