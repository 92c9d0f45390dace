-- The first and last issue month.
-- uses: clean_loans
SELECT min(issue_month_start) AS min_month, max(issue_month_start) AS max_month FROM clean_loans
