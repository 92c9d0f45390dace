-- Complaints per month received.
-- uses: clean_complaints
SELECT month_start, count(complaint_id) AS complaints_count
FROM clean_complaints
WHERE month_start IS NOT NULL
GROUP BY ALL
