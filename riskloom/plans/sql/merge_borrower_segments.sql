-- The initial load's borrower segments, followed by those that appeared since.
-- uses: banded_loans, initial_loans
SELECT row_number() OVER (ORDER BY min(initial_row) NULLS LAST, min(row_id))::INT AS borrower_segment_id,
       homeownership, verified_income, income_band, emp_length_bucket, state,
       CASE WHEN count(initial_row) = 0 THEN 'new' WHEN count(row_id) = 0 THEN 'unused' ELSE 'kept' END AS status,
       count(row_id) AS loan_count
FROM (SELECT * RENAME (row_id AS initial_row) FROM initial_loans UNION ALL BY NAME SELECT * FROM banded_loans)
GROUP BY homeownership, verified_income, income_band, emp_length_bucket, state
