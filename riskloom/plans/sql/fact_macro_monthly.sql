-- The three monthly means side by side, for the months that have an unemployment row.
-- uses: macro_monthly_mean
SELECT u.month_start,
       u.mean_value AS unemployment_rate,
       c.mean_value AS cpi_inflation_proxy,
       d.mean_value AS fed_funds_rate_avg
FROM macro_monthly_mean AS u
LEFT JOIN macro_monthly_mean AS c ON c.month_start = u.month_start AND c.dataset = 'macro_cpi'
LEFT JOIN macro_monthly_mean AS d ON d.month_start = u.month_start AND d.dataset = 'macro_dff'
WHERE u.dataset = 'macro_unrate'
