-- Each product's monthly complaints against its mean over the six calendar months before.
-- uses: fact_complaints_by_product_month
SELECT m.month_start, m.product, m.complaints_count, avg(w.complaints_count) AS baseline,
       coalesce(2 * m.complaints_count * count(w.product) > 3 * sum(w.complaints_count), false) AS is_spike
FROM fact_complaints_by_product_month AS m
LEFT JOIN fact_complaints_by_product_month AS w
       ON w.product = m.product AND date_diff('month', w.month_start, m.month_start) BETWEEN 1 AND 6
GROUP BY m.month_start, m.product, m.complaints_count
