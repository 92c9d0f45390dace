-- The first ten loans.
-- uses: raw_loans
SELECT row_id, issue_month, loan_amount, interest_rate, term, grade, loan_status, loan_purpose, annual_income
FROM raw_loans
ORDER BY row_id
LIMIT 10
