-- Risk measures by month, borrower circumstances and grade.
-- uses: banded_loans
SELECT issue_month_start AS month_start,
       coalesce(income_band, 'Unknown') AS income_band,
       coalesce(emp_length_bucket, 'Unknown') AS emp_length_bucket,
       coalesce(homeownership, 'Unknown') AS homeownership,
       coalesce(verified_income, 'Unknown') AS verified_income,
       coalesce(grade, 'Unknown') AS grade,
       count(*) AS loan_count,
       sum(amount)::DOUBLE AS exposure,
       ((2000 * sum(rate))::HUGEINT + count(rate)) // (2 * count(rate)) / 1e3 AS avg_interest_rate,
       (20000 * sum(high_risk_flag) + count(*)) // (2 * count(*)) / 1e4 AS high_risk_rate,
       (20000 * sum(behavioral_risk_flag) + count(*)) // (2 * count(*)) / 1e4 AS behavioral_risk_rate,
       sum(if(high_risk_flag = 1, amount, 0))::DOUBLE AS high_risk_exposure
FROM banded_loans
GROUP BY ALL
