-- Products ranked by complaints, with their share.
-- uses: fact_complaints_by_product_month
SELECT product, n AS complaints_count, n / nullif(sum(n) OVER (), 0) AS complaint_share,
       rank() OVER (ORDER BY n DESC)::INT AS product_rank
FROM (SELECT product, sum(complaints_count)::BIGINT AS n FROM fact_complaints_by_product_month GROUP BY ALL)
