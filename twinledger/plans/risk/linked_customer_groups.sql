-- uses: register, account_totals
WITH RECURSIVE holders AS (
    SELECT DISTINCT book, account_no, customer_id FROM register JOIN customers USING (customer_id)
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached JOIN holders mine ON mine.customer_id = other JOIN holders theirs USING (book, account_no)
),
members AS (SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1),
debts AS (
    SELECT group_id, sum(amount) AS exposure, max(worst) AS worst
    FROM (SELECT DISTINCT group_id, book, account_no FROM members JOIN holders USING (customer_id) WHERE book = 'loan')
    JOIN account_totals USING (book, account_no)
    GROUP BY 1
)
SELECT members.*, coalesce(exposure, 0) AS group_exposure, coalesce(worst, 0) AS group_worst_debt_group
FROM members LEFT JOIN debts USING (group_id)
