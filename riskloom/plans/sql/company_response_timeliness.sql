-- Each company's timely and disputed shares and its delays.
-- uses: counted_complaints
SELECT company, count(*) AS complaints_count,
       avg(CASE timely_response WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS timely_rate,
       avg(CASE consumer_disputed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS dispute_rate,
       quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_days,
       quantile_cont(delay, 0.9) FILTER (delay >= 0) AS p90_days
FROM (SELECT *, date_sent_to_company - date_received AS delay FROM counted_complaints)
WHERE company IS NOT NULL
GROUP BY ALL
