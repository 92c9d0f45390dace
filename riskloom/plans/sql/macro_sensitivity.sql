-- The regression line of each purpose's monthly high-risk rate on each macro series.
-- uses: clean_loans, fact_macro_monthly
SELECT loan_purpose, driver, count(x) AS n_months,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       nullif(corr(y, x), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *
      FROM (SELECT coalesce(loan_purpose, 'Unknown') AS loan_purpose, issue_month_start AS month_start,
                   avg(high_risk_flag) AS y
            FROM clean_loans WHERE issue_month_start IS NOT NULL GROUP BY ALL)
      LEFT JOIN fact_macro_monthly USING (month_start))
UNPIVOT INCLUDE NULLS (x FOR driver IN (unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg))
GROUP BY ALL
