-- uses: register, today
SELECT register.* FROM register JOIN today ON maturity_date - day BETWEEN 1 AND 180
WHERE close_date IS NULL OR close_date > day
