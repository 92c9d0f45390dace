-- The flag of each risk band.
-- uses: clean_loans
SELECT risk_band, high_risk_flag, count(*) AS n_rows FROM clean_loans GROUP BY ALL
