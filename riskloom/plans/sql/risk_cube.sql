-- Exposure and risk for every subset of year, purpose, term and state.
-- uses: clean_loans
SELECT grouping(issue_year, loan_purpose, term_bucket, state)::INT AS rolled_up,
       issue_year, loan_purpose, term_bucket, state, count(*) AS loan_count, sum(amount)::DOUBLE AS exposure,
       sum(if(high_risk_flag = 1, amount, 0))::DOUBLE AS high_risk_exposure, avg(high_risk_flag) AS high_risk_rate
FROM (SELECT year(issue_month_start)::INT AS issue_year, coalesce(loan_purpose, 'Unknown') AS loan_purpose,
             coalesce(term_bucket, 'Unknown') AS term_bucket, coalesce(state, 'Unknown') AS state,
             amount, high_risk_flag
      FROM clean_loans)
GROUP BY CUBE (issue_year, loan_purpose, term_bucket, state)
HAVING count(*) > 0
