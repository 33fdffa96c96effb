-- uses: customer_base
SELECT book, customer_id, balance, row_number() OVER ranking AS balance_rank,
       balance / sum(balance) OVER (PARTITION BY book) AS share,
       sum(balance) OVER ranking / sum(balance) OVER (PARTITION BY book) AS cumulative_share
FROM (SELECT customer_id, unnest(['deposit', 'loan']) AS book,
             unnest([current_deposit_balance, current_loan_balance]) AS balance
      FROM customer_base)
WHERE balance > 0
WINDOW ranking AS (PARTITION BY book ORDER BY balance DESC, customer_id)
