-- Monthly exposure and risk beside unemployment.
-- uses: portfolio_monthly
SELECT * EXCLUDE (year, month, avg_interest_rate, cpi_proxy, fed_funds_rate) FROM portfolio_monthly
