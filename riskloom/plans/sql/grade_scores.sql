-- The score of each tidied grade.
-- uses: clean_loans
SELECT grade_clean, grade_score, count(*) AS n_rows FROM clean_loans GROUP BY ALL
