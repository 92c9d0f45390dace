-- The control totals of the five views over the loaded warehouse.
-- uses: loadable_loans, fact_complaints_monthly, fact_complaints_by_product_month
SELECT view_name,
       count(n) AS row_count,
       count(n) FILTER (month_start IS NULL) AS null_month_rows,
       coalesce(sum(n), 0)::BIGINT AS total_count,
       sum(exposure)::DOUBLE AS total_exposure
FROM unnest(['vw_portfolio_monthly', 'vw_risk_by_product', 'vw_risk_by_segment',
             'vw_complaints_monthly', 'vw_complaints_product_month']) AS views(view_name)
LEFT JOIN (
    SELECT 'vw_portfolio_monthly' AS view_name, issue_month_start AS month_start, count(*) AS n,
           sum(amount) AS exposure
    FROM loadable_loans GROUP BY issue_month_start
    UNION ALL
    SELECT 'vw_risk_by_product', issue_month_start, count(*), sum(amount)
    FROM loadable_loans
    GROUP BY issue_month_start, [coalesce(x, 'Unknown') FOR x IN [loan_purpose, term_bucket, grade]]
    UNION ALL
    SELECT 'vw_risk_by_segment', issue_month_start, count(*), sum(amount)
    FROM loadable_loans
    GROUP BY issue_month_start,
             [coalesce(x, 'Unknown') FOR x IN [income_band, emp_length_bucket, homeownership, verified_income, grade]]
    UNION ALL
    SELECT 'vw_complaints_monthly', month_start, complaints_count, NULL FROM fact_complaints_monthly
    UNION ALL
    SELECT 'vw_complaints_product_month', month_start, complaints_count, NULL
    FROM fact_complaints_by_product_month WHERE length(product) <= 100
) USING (view_name)
GROUP BY view_name
