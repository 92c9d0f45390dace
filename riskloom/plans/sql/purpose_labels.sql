-- The label under which each purpose is reported.
-- uses: clean_loans
SELECT loan_purpose, count(*) AS n_rows, coalesce(loan_purpose, 'Unknown') AS reported_as
FROM clean_loans
GROUP BY ALL
