-- uses: register, snapshot_slice
SELECT * FROM register SEMI JOIN snapshot_slice USING (book, account_no)
