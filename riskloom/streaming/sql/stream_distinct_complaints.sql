-- Distinct complaints per product in four-week windows that start on Mondays.
-- uses: counted_complaints
SELECT window_start, product, count(DISTINCT complaint_id) AS distinct_complaints
FROM (SELECT *, date_trunc('week', date_received)::DATE - unnest([0, 7, 14, 21]) AS window_start
      FROM counted_complaints WHERE product IS NOT NULL)
GROUP BY ALL
