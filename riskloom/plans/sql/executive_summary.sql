-- The key findings from the rows and rounded values that the warehouse accepts.
-- uses: loadable_loans, fact_complaints_by_product_month, complaints_latest_mom
WITH purposes AS (
    SELECT coalesce(loan_purpose, 'Unknown') AS purpose, count(*) AS n, sum(amount) AS total,
           sum(if(high_risk_flag = 1, amount, 0)) AS high
    FROM loadable_loans GROUP BY ALL
)
SELECT 'portfolio' AS finding,
       unnest(['loan_count', 'total_exposure', 'high_risk_exposure', 'high_risk_exposure_pct']) AS item,
       unnest([coalesce(sum(n), 0), sum(total), sum(high),
               round(sum(high) / nullif(sum(total), 0), 4)])::DOUBLE AS value
FROM purposes
UNION ALL SELECT 'purpose_exposure', purpose, total / nullif(sum(total) OVER (), 0) FROM purposes
UNION ALL SELECT 'purpose_high_risk', purpose, high / nullif(sum(high) OVER (), 0) FROM purposes
UNION ALL SELECT 'complaint_product', product, sum(complaints_count) / nullif(sum(sum(complaints_count)) OVER (), 0)
          FROM fact_complaints_by_product_month WHERE length(product) <= 100 GROUP BY product
UNION ALL SELECT 'complaint_growth', month_start::VARCHAR, mom_growth_rate FROM complaints_latest_mom
UNION ALL SELECT 'risk_driver',
                 unnest(['behavioral_risk_flag', 'unemployment_rate', 'cpi_inflation_proxy', 'fed_funds_rate_avg']),
                 nullif(unnest([corr(behavioral_risk_flag, high_risk_flag),
                                corr(unemployment_rate::VARCHAR::DECIMAL(6, 3), high_risk_flag),
                                corr(cpi_inflation_proxy::VARCHAR::DECIMAL(10, 4), high_risk_flag),
                                corr(fed_funds_rate_avg::VARCHAR::DECIMAL(6, 3), high_risk_flag)]), 'NaN'::DOUBLE)
          FROM loadable_loans
