-- The tidied form of each grade.
-- uses: clean_loans
SELECT grade, grade_clean, count(*) AS n_rows FROM clean_loans GROUP BY ALL
