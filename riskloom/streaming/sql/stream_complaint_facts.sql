-- Both complaint facts in one table.
-- uses: fact_complaints_monthly, fact_complaints_by_product_month
SELECT 'product_month' AS grain, * FROM fact_complaints_by_product_month
UNION ALL BY NAME SELECT 'month' AS grain, * FROM fact_complaints_monthly
