-- uses: as_of_date
SELECT as_of_date AS day FROM as_of_date
