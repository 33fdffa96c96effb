-- uses: customer_base
WITH changes AS (
    SELECT customer_id, book, (100 * (q - y)) / (100 * y) AS balance_change
    FROM (SELECT customer_id, unnest(['deposit', 'loan']) AS book,
                 unnest([avg_deposit_balance_90d, avg_loan_balance_90d]) AS q,
                 unnest([avg_deposit_balance_365d, avg_loan_balance_365d]) AS y
          FROM customer_base)
    WHERE y > 0 AND q < y
)
SELECT book, (row_number() OVER (PARTITION BY book ORDER BY balance_change, customer_id))::INT AS decline_rank,
       customer_id, balance_change
FROM changes
QUALIFY decline_rank <= 20
