-- Both complaint facts from the delivered files.
-- uses: ingest_complaint_files
WITH dated AS (
    SELECT date_trunc('month', date_received)::DATE AS month_start, product,
           complaint_id IS NOT NULL OR NOT list_contains(header, 'Complaint ID') AS counts
    FROM ingest_complaint_files JOIN delivered_files USING (file_id)
    WHERE dataset = 'complaint_files' AND date_received IS NOT NULL
)
SELECT 'month' AS grain, month_start, NULL AS product, count(*) FILTER (counts) AS complaints_count
FROM dated GROUP BY month_start
UNION ALL
SELECT 'product_month', month_start, product, count(*) FILTER (counts)
FROM dated WHERE product IS NOT NULL GROUP BY month_start, product
