-- Flagged loans and their exposure by month and risk band.
-- uses: clean_loans
SELECT issue_month_start AS month_start, risk_band, count(*) AS loan_count,
       sum(behavioral_risk_flag)::BIGINT AS flagged_loans,
       avg(behavioral_risk_flag) AS behavioral_risk_rate,
       sum(if(behavioral_risk_flag = 1, amount, 0))::DOUBLE AS flagged_exposure
FROM clean_loans
GROUP BY ALL
