-- Loans with valid values and every feature that depends on the loan alone.
-- "amount" and "rate" are the decimals that reports add up.
-- uses: raw_loans
SELECT *,
       list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], grade_clean) AS grade_score,
       CASE WHEN grade_clean IN ('A', 'B') THEN 'Low'
            WHEN grade_clean = 'C' THEN 'Medium'
            WHEN grade_clean IN ('D', 'E', 'F', 'G') THEN 'High'
            ELSE 'Unknown' END AS risk_band,
       (risk_band = 'High')::TINYINT AS high_risk_flag,
       coalesce(num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
                OR months_since_90d_late < 24 OR months_since_last_delinqu < 24,
                false)::TINYINT AS behavioral_risk_flag,
       CASE WHEN emp_length > 10 THEN '10+'
            WHEN emp_length > 5 THEN '6-10'
            WHEN emp_length > 2 THEN '3-5'
            WHEN emp_length > 0 THEN '1-2'
            WHEN emp_length <= 0 THEN '0 or less' END AS emp_length_bucket,
       replace(term, ' months', '') AS term_bucket,
       try_cast(loan_amount::VARCHAR AS DECIMAL(14, 2)) AS amount,
       try_cast(interest_rate::VARCHAR AS DECIMAL(6, 3)) AS rate
FROM (SELECT * REPLACE (CASE WHEN loan_amount > 0 THEN loan_amount END AS loan_amount,
                        CASE WHEN annual_income > 0 THEN annual_income END AS annual_income,
                        CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END AS interest_rate),
             upper(regexp_replace(grade, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS grade_clean,
             CASE WHEN regexp_full_match(issue_month, '[A-Za-z]{3}-\d{4}|\d{4}-\d{2}(-\d{2})?')
                       AND NOT contains(issue_month, '0000')
                  THEN date_trunc('month', try_strptime(issue_month, ['%b-%Y', '%Y-%m', '%Y-%m-%d']))
             END::DATE AS issue_month_start
      FROM raw_loans)
