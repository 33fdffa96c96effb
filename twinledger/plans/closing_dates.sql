-- uses: common_dates
SELECT max(day) AS day FROM common_dates GROUP BY year(day), month(day)
