-- Loans, exposure and risk rates by income band and grade.
-- uses: banded_loans
SELECT coalesce(income_band, 'Unknown') AS income_band, coalesce(grade, 'Unknown') AS grade,
       count(*) AS loan_count, sum(amount)::DOUBLE AS exposure,
       avg(high_risk_flag) AS high_risk_rate, avg(behavioral_risk_flag) AS behavioral_risk_rate
FROM banded_loans
GROUP BY ALL
