-- Violations of each warehouse rule. The tables are built by grouping on their keys, which therefore hold.
-- uses: dim_borrower_segment, dim_loan_product, fact_loans, fact_macro_monthly, fact_complaints_by_product_month
WITH limits(column_name, rule_name, digits, scale, tables) AS (VALUES
    ('grade', 'length', 5, 0, ['fact_loans', 'dim_loan_product']),
    ('sub_grade', 'length', 5, 0, ['fact_loans', 'dim_loan_product']),
    ('state', 'length', 10, 0, ['dim_borrower_segment']),
    ('term_bucket', 'length', 10, 0, ['fact_loans', 'dim_loan_product']),
    ('term', 'length', 20, 0, ['fact_loans', 'dim_loan_product']),
    ('loan_status', 'length', 50, 0, ['fact_loans']),
    ('homeownership', 'length', 50, 0, ['fact_loans', 'dim_borrower_segment']),
    ('verified_income', 'length', 50, 0, ['fact_loans', 'dim_borrower_segment']),
    ('disbursement_method', 'length', 50, 0, ['dim_loan_product']),
    ('application_type', 'length', 50, 0, ['dim_loan_product']),
    ('loan_purpose', 'length', 100, 0, ['fact_loans', 'dim_loan_product']),
    ('product', 'length', 100, 0, ['fact_complaints_by_product_month']),
    ('loan_amount', 'range', 14, 2, ['fact_loans']),
    ('installment', 'range', 14, 2, ['fact_loans']),
    ('balance', 'range', 14, 2, ['fact_loans']),
    ('interest_rate', 'range', 6, 3, ['fact_loans']),
    ('debt_to_income', 'range', 8, 3, ['fact_loans']),
    ('unemployment_rate', 'range', 6, 3, ['fact_loans', 'fact_macro_monthly']),
    ('cpi_inflation_proxy', 'range', 10, 4, ['fact_loans', 'fact_macro_monthly']),
    ('fed_funds_rate_avg', 'range', 6, 3, ['fact_loans', 'fact_macro_monthly'])
),
cells AS (
    FROM (SELECT 'fact_loans' AS table_name, COLUMNS(*)::VARCHAR FROM fact_loans
          UNION ALL BY NAME SELECT 'fact_macro_monthly' AS table_name, COLUMNS(*)::VARCHAR FROM fact_macro_monthly
          UNION ALL BY NAME SELECT 'dim_loan_product' AS table_name, COLUMNS(*)::VARCHAR FROM dim_loan_product
          UNION ALL BY NAME
          SELECT 'dim_borrower_segment' AS table_name, COLUMNS(*)::VARCHAR FROM dim_borrower_segment
          UNION ALL BY NAME
          SELECT 'fact_complaints_by_product_month' AS table_name, product FROM fact_complaints_by_product_month)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, rule_name, column_name,
       count(*) FILTER (CASE rule_name
                            WHEN 'length' THEN length(cell) > digits
                            ELSE abs(try_cast(cell AS DOUBLE)) >= (repeat('9', digits) || '.5e-' || scale)::DOUBLE
                        END) AS violations
FROM (SELECT *, unnest(tables) AS table_name FROM limits)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT unnest(['dim_time', 'dim_borrower_segment', 'dim_loan_product', 'fact_macro_monthly',
               'fact_complaints_monthly', 'fact_complaints_by_product_month']), 'key', NULL, 0
