-- Lending and complaints per month of the loaded warehouse.
-- uses: dim_time, loadable_loans, complaints_monthly
SELECT month_start, loan_count, total::DOUBLE AS total_exposure,
       (2000000 * high + 100 * total)::HUGEINT // nullif(200 * total, 0)::HUGEINT / 1e4 AS high_risk_exposure_pct,
       unemployment::VARCHAR::DECIMAL(6, 3)::DOUBLE AS unemployment_rate,
       complaints_count, mom_growth_rate
FROM dim_time
LEFT JOIN (SELECT issue_month_start AS month_start, count(*) AS loan_count, sum(amount) AS total,
                  sum(if(high_risk_flag = 1, amount, 0)) AS high, max(unemployment_rate) AS unemployment
           FROM loadable_loans GROUP BY ALL) USING (month_start)
LEFT JOIN complaints_monthly USING (month_start)
