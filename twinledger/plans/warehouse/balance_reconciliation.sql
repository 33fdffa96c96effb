-- uses: register, ledger
WITH claimed AS (
    SELECT book, snapshot_date, account_no, coalesce(balance, 0) AS amount,
           (SELECT count(*) FROM register r JOIN customers USING (customer_id)
            WHERE r.book = l.book AND r.account_no = l.account_no) AS n
    FROM ledger l
)
SELECT book, snapshot_date, sum(amount) AS ledger_total,
       sum(if(n = 0, amount, 0)) AS unassigned,
       count(DISTINCT account_no) FILTER (n = 0) AS unassigned_accounts,
       sum(amount * greatest(n - 1, 0)) AS overcounted,
       sum(amount * n) AS customer_total
FROM claimed
GROUP BY ALL
