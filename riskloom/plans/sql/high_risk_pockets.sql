-- The sizeable, lifted pockets that no wider pocket matches, from the full cube.
-- uses: banded_loans
WITH pockets AS MATERIALIZED (
    SELECT homeownership, verified_income, income_band, emp_length_bucket, state,
           loan_purpose, term_bucket, application_type, disbursement_method, behavioral_risk_flag,
           count(*) AS loan_count, sum(high_risk_flag)::BIGINT AS high_risk_loans,
           high_risk_loans / loan_count AS high_risk_rate,
           high_risk_rate / (SELECT avg(high_risk_flag) FROM banded_loans) AS lift,
           sum(loan_amount) FILTER (high_risk_flag = 1) AS high_risk_exposure,
           [homeownership, verified_income, income_band, emp_length_bucket, state,
            loan_purpose, term_bucket, application_type, disbursement_method, behavioral_risk_flag::VARCHAR] AS fixed,
           bit_count(grouping(homeownership, verified_income, income_band, emp_length_bucket, state,
                              loan_purpose, term_bucket, application_type, disbursement_method,
                              behavioral_risk_flag)) AS free
    FROM banded_loans
    GROUP BY CUBE (homeownership, verified_income, income_band, emp_length_bucket, state,
                   loan_purpose, term_bucket, application_type, disbursement_method, behavioral_risk_flag)
    HAVING loan_count >= 30 AND 1000 * loan_count >= (SELECT count(*) FROM banded_loans)
       AND list_count(fixed) + free = 10
)
SELECT * EXCLUDE (fixed, free)
FROM pockets AS p
WHERE high_risk_loans > 0
  AND (SELECT 2 * p.high_risk_loans * loan_count >= 3 * high_risk_loans * p.loan_count FROM pockets WHERE free = 10)
  AND NOT EXISTS (FROM pockets AS w
                  WHERE w.free > p.free AND w.high_risk_rate >= p.high_risk_rate
                    AND list_bool_and([w.fixed[i] IS NULL OR w.fixed[i] IS NOT DISTINCT FROM p.fixed[i]
                                       FOR i IN range(1, 11)]))
