-- Loan products, numbered by first appearance.
-- uses: clean_loans
SELECT row_number() OVER (ORDER BY min(row_id))::INT AS loan_product_id,
       loan_purpose, term, term_bucket, grade, sub_grade, disbursement_method, application_type
FROM clean_loans
GROUP BY loan_purpose, term, term_bucket, grade, sub_grade, disbursement_method, application_type
