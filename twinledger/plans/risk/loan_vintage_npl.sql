-- uses: register, month_end_balances
SELECT vintage, snapshot_date, count(*) AS accounts, sum(balance) AS exposure,
       count(*) FILTER (debt_group >= 3) AS bad_accounts, sum(if(debt_group >= 3, balance, 0)) AS bad_exposure,
       if(exposure > 0, bad_exposure / exposure, NULL) AS npl_ratio
FROM month_end_balances
LEFT JOIN (SELECT book, account_no, date_trunc('quarter', min(started))::DATE AS vintage FROM register GROUP BY 1, 2)
     USING (book, account_no)
WHERE book = 'loan'
GROUP BY 1, 2
