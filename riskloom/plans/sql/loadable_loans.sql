-- The rows of the loan fact that fit the warehouse's types.
-- uses: fact_loans
SELECT *, try_cast(loan_amount::VARCHAR AS DECIMAL(14, 2)) AS amount
FROM fact_loans
WHERE (greatest(length(grade), length(sub_grade)) > 5
       OR length(term_bucket) > 10
       OR length(term) > 20
       OR greatest(length(loan_status), length(homeownership), length(verified_income)) > 50
       OR length(loan_purpose) > 100
       OR greatest(abs(loan_amount), abs(installment), abs(balance)) >= 999999999999.995
       OR greatest(abs(interest_rate), abs(unemployment_rate), abs(fed_funds_rate_avg)) >= 999.9995
       OR abs(debt_to_income) >= 99999.9995
       OR abs(cpi_inflation_proxy) >= 999999.99995) IS NOT TRUE
