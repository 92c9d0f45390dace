-- The denormalised loan fact.
-- uses: loans_processed
SELECT issue_month_start, loan_amount, interest_rate, installment, balance, loan_status, high_risk_flag,
       behavioral_risk_flag, risk_band, income_band, emp_length_bucket, term, term_bucket, loan_purpose,
       grade, sub_grade, homeownership, verified_income, debt_to_income,
       unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg
FROM loans_processed
