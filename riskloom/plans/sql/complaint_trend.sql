-- Monthly complaints with their mean over the trailing twelve calendar months.
-- uses: fact_complaints_monthly
SELECT m.month_start, m.complaints_count, count(*)::INT AS window_months, avg(w.complaints_count) AS trailing_mean
FROM fact_complaints_monthly AS m
JOIN fact_complaints_monthly AS w ON w.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
GROUP BY ALL
