-- The month that each spelling is read as.
-- uses: clean_loans
SELECT issue_month, issue_month_start, count(*) AS n_rows FROM clean_loans GROUP BY ALL
