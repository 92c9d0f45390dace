-- Complaints per month and product, with their change and growth.
-- uses: fact_complaints_by_product_month
SELECT month_start, product, complaints_count, complaints_count - previous AS mom_change,
       sign(mom_change) * ((20000 * abs(mom_change) + previous) // nullif(2 * previous, 0)) / 1e4 AS mom_growth_rate
FROM (SELECT *, lag(complaints_count) OVER (PARTITION BY product ORDER BY month_start) AS previous
      FROM fact_complaints_by_product_month)
