-- Lending beside complaints for the months that have both.
-- uses: portfolio_monthly, complaints_monthly
SELECT month_start, loan_count, high_risk_exposure_pct, complaints_count, mom_growth_rate
FROM portfolio_monthly JOIN complaints_monthly USING (month_start)
