-- Correlation of being high-risk with the behavioural flag and each macro value.
-- uses: fact_loans
SELECT driver, count(x) AS n_loans, nullif(corr(x, high_risk_flag), 'NaN'::DOUBLE) AS correlation
FROM unnest(['behavioral_risk_flag', 'unemployment_rate', 'cpi_inflation_proxy', 'fed_funds_rate_avg']) AS d(driver)
LEFT JOIN (FROM fact_loans
           UNPIVOT INCLUDE NULLS (
               x FOR driver IN (behavioral_risk_flag, unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg))
) USING (driver)
GROUP BY ALL
