-- The feasibility report.
-- uses: dataset_inventory, top_missing_columns, top_values, numeric_summary, date_ranges
SELECT 'shape' AS section, dataset, unnest(['rows', 'columns']) AS item,
       unnest([n_rows, n_columns])::DOUBLE AS value
FROM dataset_inventory
UNION ALL SELECT 'missing_pct', 'loans', * FROM top_missing_columns
UNION ALL SELECT 'loan_status', 'loans', * FROM top_values
UNION ALL SELECT 'grade', 'loans', grade, count(*) FROM raw_loans WHERE grade IS NOT NULL GROUP BY grade
UNION ALL SELECT 'emp_length', 'loans', (emp_length + 0e0)::VARCHAR, count(*) FROM raw_loans GROUP BY emp_length
UNION ALL (SELECT 'product', 'complaints', product, count(*) AS n
           FROM raw_complaints WHERE product IS NOT NULL GROUP BY product ORDER BY n DESC, product LIMIT 10)
UNION ALL SELECT 'interest_rate', 'loans', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
                 unnest([n_values, mean_value, std_value, min_value, p25, p50, p75, max_value])
          FROM numeric_summary WHERE column_name = 'interest_rate'
UNION ALL SELECT unnest(['first_date', 'last_date']), dataset, unnest([first_date, last_date])::VARCHAR, NULL
          FROM date_ranges
