-- Each series' rows, values and months with a value within the loans' period.
-- uses: macro_in_loan_period
SELECT dataset, count(month_start) AS n_rows, count(observed_value) AS n_values,
       count(DISTINCT month_start) FILTER (observed_value IS NOT NULL) AS months_with_value,
       (SELECT date_diff('month', min_month, max_month)::INT + 1 FROM loan_period) AS months_in_window
FROM unnest(['macro_unrate', 'macro_cpi', 'macro_dff']) AS series(dataset)
LEFT JOIN macro_in_loan_period USING (dataset)
GROUP BY dataset
