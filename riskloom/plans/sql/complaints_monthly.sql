-- Monthly complaints with their change and growth against the previous observed month.
-- uses: fact_complaints_monthly
SELECT month_start,
       complaints_count,
       complaints_count - previous AS mom_change,
       sign(mom_change) * ((20000 * abs(mom_change) + previous) // nullif(2 * previous, 0)) / 1e4
           AS mom_growth_rate
FROM (SELECT *, lag(complaints_count) OVER (ORDER BY month_start) AS previous FROM fact_complaints_monthly)
