-- uses: register
SELECT customer_id, if(book = 'deposit', 'DEP|', 'LOAN|') || account_no AS account_key, close_date FROM register
