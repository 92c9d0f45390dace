-- Each product's share of a month's complaints.
-- uses: fact_complaints_by_product_month
SELECT *, complaints_count / nullif(month_total, 0) AS month_share
FROM (SELECT *, sum(complaints_count) OVER (PARTITION BY month_start)::BIGINT AS month_total
      FROM fact_complaints_by_product_month)
