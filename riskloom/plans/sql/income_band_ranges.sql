-- The incomes that each band spans.
-- uses: banded_loans
SELECT income_band, min(annual_income) AS lowest_income, max(annual_income) AS highest_income, count(*) AS n_rows
FROM banded_loans
GROUP BY ALL
