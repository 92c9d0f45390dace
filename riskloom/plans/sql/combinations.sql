-- The combinations of purpose and state that occur.
-- uses: clean_loans
SELECT loan_purpose, state, count(*) AS loan_count, min(row_id) AS first_row_id FROM clean_loans GROUP BY ALL
