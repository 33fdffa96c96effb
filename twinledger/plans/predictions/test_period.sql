-- uses: closing_dates
SELECT list(day ORDER BY day)[-4] AS cutoff, max(day) AS last_closing FROM closing_dates HAVING count(*) >= 7
