-- Complaints per month and product, before and after the updates.
-- uses: fact_complaints_by_product_month, upsert_complaints
SELECT month_start, product, complaints_count AS old_count, new_count
FROM fact_complaints_by_product_month
FULL JOIN (SELECT date_trunc('month', date_received)::DATE AS month_start, product, count(complaint_id) AS new_count
           FROM upsert_complaints WHERE date_received IS NOT NULL AND product IS NOT NULL
           GROUP BY ALL) USING (month_start, product)
