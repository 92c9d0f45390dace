-- Each series' last known value per month.
-- uses: macro_in_loan_period
SELECT dataset,
       month_start,
       CASE WHEN observed_value IS NOT NULL THEN observation_date END AS closing_date,
       observed_value AS closing_value
FROM macro_in_loan_period
QUALIFY row_number() OVER (PARTITION BY dataset, month_start
                           ORDER BY observed_value IS NULL, observation_date DESC, observed_value DESC) = 1
