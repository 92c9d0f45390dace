-- The rows of each analytics table that fit the warehouse's types, and those that do not.
-- uses: dim_time, dim_borrower_segment, dim_loan_product, loadable_loans
-- uses: fact_macro_monthly, fact_complaints_monthly, fact_complaints_by_product_month
SELECT table_name, offered - rows_rejected AS rows_loaded, rows_rejected
FROM (SELECT 'dim_time' AS table_name, count(*) AS offered, 0 AS rows_rejected FROM dim_time
      UNION ALL
      SELECT 'dim_borrower_segment', count(*),
             count(*) FILTER (length(homeownership) > 50 OR length(verified_income) > 50 OR length(state) > 10)
      FROM dim_borrower_segment
      UNION ALL
      SELECT 'dim_loan_product', count(*),
             count(*) FILTER (length(loan_purpose) > 100 OR length(term) > 20 OR length(term_bucket) > 10
                              OR length(grade) > 5 OR length(sub_grade) > 5
                              OR length(disbursement_method) > 50 OR length(application_type) > 50)
      FROM dim_loan_product
      UNION ALL
      SELECT 'fact_loans', count(*), count(*) - (SELECT count(*) FROM loadable_loans) FROM loans
      UNION ALL
      SELECT 'fact_macro_monthly', count(*),
             count(*) FILTER (greatest(abs(unemployment_rate), abs(fed_funds_rate_avg)) >= 999.9995
                              OR abs(cpi_inflation_proxy) >= 999999.99995)
      FROM fact_macro_monthly
      UNION ALL
      SELECT 'fact_complaints_monthly', count(*), 0 FROM fact_complaints_monthly
      UNION ALL
      SELECT 'fact_complaints_by_product_month', count(*), count(*) FILTER (length(product) > 100)
      FROM fact_complaints_by_product_month)
