-- The ten companies with the most complaints per product and year.
-- uses: counted_complaints
SELECT product, year,
       row_number() OVER (PARTITION BY product, year ORDER BY complaints_count DESC, company)::INT AS company_rank,
       company, complaints_count,
       complaints_count / sum(complaints_count) OVER (PARTITION BY product, year) AS complaint_share
FROM (SELECT product, year(date_received)::INT AS year, company, count(*) AS complaints_count
      FROM counted_complaints WHERE product IS NOT NULL AND company IS NOT NULL GROUP BY ALL)
QUALIFY company_rank <= 10
