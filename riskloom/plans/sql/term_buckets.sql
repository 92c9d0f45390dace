-- The bucket of each term.
-- uses: clean_loans
SELECT term, term_bucket, count(*) AS n_rows FROM clean_loans GROUP BY ALL
