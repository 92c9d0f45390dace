-- The company and product pairs with at least half a percent of the complaints.
-- uses: raw_complaints
SELECT company, product, count(*) AS count_estimate, sum(count(*)) OVER ()::BIGINT AS total_complaints
FROM raw_complaints
WHERE complaint_id IS NOT NULL AND company IS NOT NULL AND product IS NOT NULL
GROUP BY company, product
QUALIFY 200 * count_estimate >= total_complaints
