-- Complaints per month received and product.
-- uses: clean_complaints
SELECT month_start, product, count(complaint_id) AS complaints_count
FROM clean_complaints
WHERE month_start IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
