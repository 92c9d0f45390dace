-- Risk measures by loan status.
-- uses: clean_loans
SELECT loan_status,
       count(*) AS loan_count,
       sum(amount)::DOUBLE AS exposure,
       ((2000 * sum(rate))::HUGEINT + count(rate)) // (2 * count(rate)) / 1e3 AS avg_interest_rate,
       (20000 * sum(high_risk_flag) + count(*)) // (2 * count(*)) / 1e4 AS high_risk_rate,
       (20000 * sum(behavioral_risk_flag) + count(*)) // (2 * count(*)) / 1e4 AS behavioral_risk_rate,
       sum(if(high_risk_flag = 1, amount, 0))::DOUBLE AS high_risk_exposure
FROM clean_loans
GROUP BY ALL
