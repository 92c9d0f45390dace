-- Each series' mean per month, in integer arithmetic so that a tie stays a tie.
-- uses: macro_in_loan_period
SELECT dataset,
       month_start,
       (sum((observed_value::VARCHAR::DECIMAL(24, 14) * 100000000000000)::HUGEINT) * 1000000
            // count(observed_value) || 'e-20')::DOUBLE AS mean_value
FROM macro_in_loan_period
GROUP BY ALL
