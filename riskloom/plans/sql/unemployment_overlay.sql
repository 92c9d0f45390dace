-- Monthly risk rates beside unemployment.
-- uses: portfolio_monthly
SELECT month_start, loan_count, high_risk_exposure_pct, behavioral_risk_rate, unemployment_rate
FROM portfolio_monthly
