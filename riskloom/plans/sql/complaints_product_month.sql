-- Complaints by month and product, labelled.
-- uses: fact_complaints_by_product_month
SELECT * REPLACE (coalesce(product, 'Unknown') AS product) FROM fact_complaints_by_product_month
