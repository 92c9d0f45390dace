-- Borrower segments, numbered by first appearance.
-- uses: banded_loans
SELECT row_number() OVER (ORDER BY min(row_id))::INT AS borrower_segment_id,
       homeownership, verified_income, income_band, emp_length_bucket, state
FROM banded_loans
GROUP BY homeownership, verified_income, income_band, emp_length_bucket, state
