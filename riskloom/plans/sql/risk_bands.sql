-- The risk band of each grade.
-- uses: clean_loans
SELECT grade, risk_band, count(*) AS n_rows FROM clean_loans GROUP BY ALL
