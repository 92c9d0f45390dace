-- The month dimension.
-- uses: months_in_use
SELECT month_start,
       year(month_start)::INT AS year,
       month(month_start)::INT AS month,
       printf('%04dQ%d', year(month_start), quarter(month_start)) AS quarter
FROM months_in_use
