-- How many of a month's complaints were known at its close and soon after.
-- uses: counted_complaints
SELECT month_start, count(*) AS complaints_count, count(*) FILTER (days <= 0) AS known_at_close,
       count(*) FILTER (days <= 7) AS known_after_7, count(*) FILTER (days <= 30) AS known_after_30,
       avg((days > 0)::INT) AS late_share
FROM (SELECT *, loaded_at::DATE - last_day(date_received) AS days FROM counted_complaints)
GROUP BY ALL
