-- Each company's complaints per day, week and preceding twelve weeks.
-- uses: counted_complaints
WITH days AS (
    SELECT company, date_received, count(*) AS n FROM counted_complaints WHERE company IS NOT NULL GROUP BY ALL
)
SELECT *, week_count >= 5 AND prior_count > 0 AND 4 * week_count > prior_count AS is_surge
FROM (SELECT d.company, d.date_received, d.n AS day_count,
             sum(if(d.date_received - e.date_received < 7, e.n, 0))::BIGINT AS week_count,
             sum(if(d.date_received - e.date_received < 7, 0, e.n))::BIGINT AS prior_count
      FROM days AS d
      JOIN days AS e ON e.company = d.company AND e.date_received BETWEEN d.date_received - 90 AND d.date_received
      GROUP BY ALL)
