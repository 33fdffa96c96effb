-- uses: maturing_rows, account_totals
SELECT book, date_trunc('month', due)::DATE AS maturity_month, count(*) AS accounts, coalesce(sum(amount), 0) AS balance
FROM (SELECT book, account_no, min(maturity_date) AS due FROM maturing_rows GROUP BY 1, 2)
LEFT JOIN account_totals USING (book, account_no)
GROUP BY 1, 2
