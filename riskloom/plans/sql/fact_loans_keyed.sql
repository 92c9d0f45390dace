-- Each loan with the keys of its dimensions.
-- uses: banded_loans, dim_borrower_segment, dim_loan_product
SELECT row_id, issue_month_start AS month_start, borrower_segment_id, loan_product_id, loan_amount
FROM banded_loans AS l
JOIN dim_borrower_segment AS s
  ON [l.homeownership, l.verified_income, l.income_band, l.emp_length_bucket, l.state]
     IS NOT DISTINCT FROM [s.homeownership, s.verified_income, s.income_band, s.emp_length_bucket, s.state]
JOIN dim_loan_product AS p
  ON [l.loan_purpose, l.term, l.grade, l.sub_grade, l.disbursement_method, l.application_type]
     IS NOT DISTINCT FROM [p.loan_purpose, p.term, p.grade, p.sub_grade, p.disbursement_method, p.application_type]
