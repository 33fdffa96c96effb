-- uses: today, common_dates
FROM today
UNION ALL
(SELECT day FROM common_dates WHERE (FROM today) - day >= 90 ORDER BY day DESC LIMIT 1)
