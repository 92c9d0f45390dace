-- The flag of each credit history.
-- uses: clean_loans
SELECT num_accounts_120d_past_due, num_historical_failed_to_pay, months_since_90d_late,
       months_since_last_delinqu, behavioral_risk_flag, count(*) AS n_rows
FROM clean_loans
GROUP BY ALL
