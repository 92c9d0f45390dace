-- Missing macro values per month and per loan.
-- uses: fact_macro_monthly, fact_loans
SELECT *, round_even(10000 * n_missing / nullif(n_rows, 0), 0) / 100 AS missing_pct
FROM (SELECT table_name, unnest(['unemployment_rate', 'cpi_inflation_proxy', 'fed_funds_rate_avg']) AS column_name,
             n_rows, n_rows - unnest(present) AS n_missing
      FROM (SELECT 'fact_macro_monthly' AS table_name, count(*) AS n_rows,
                   [count(unemployment_rate), count(cpi_inflation_proxy), count(fed_funds_rate_avg)] AS present
            FROM fact_macro_monthly
            UNION ALL
            SELECT 'fact_loans', count(*),
                   [count(unemployment_rate), count(cpi_inflation_proxy), count(fed_funds_rate_avg)]
            FROM fact_loans))
