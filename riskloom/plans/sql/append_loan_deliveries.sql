-- Loans per month and final income band, with those added and rebanded since the initial load.
-- uses: banded_loans, initial_loans
SELECT l.issue_month_start AS month_start, l.income_band, count(*) AS loan_count,
       count(*) FILTER (i.row_id IS NULL) AS added_loans,
       count(*) FILTER (i.income_band <> l.income_band) AS rebanded_loans, sum(l.amount)::DOUBLE AS exposure
FROM banded_loans AS l
LEFT JOIN initial_loans AS i ON i.row_id = l.row_id
GROUP BY ALL
