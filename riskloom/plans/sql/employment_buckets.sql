-- The bucket of each employment length.
-- uses: clean_loans
SELECT emp_length, emp_length_bucket, count(*) AS n_rows FROM clean_loans GROUP BY ALL
