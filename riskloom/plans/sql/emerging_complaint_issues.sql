-- Each issue's share of its product in the last three complete months and the twelve before.
-- uses: counted_complaints
SELECT *, recent_share / nullif(earlier_share, 0) AS lift
FROM (SELECT *, recent_count / nullif(sum(recent_count) OVER (PARTITION BY product), 0) AS recent_share,
             earlier_count / nullif(sum(earlier_count) OVER (PARTITION BY product), 0) AS earlier_share
      FROM (SELECT product, issue, count(*) FILTER (age <= 3) AS recent_count,
                   count(*) FILTER (age > 3) AS earlier_count
            FROM (SELECT *, date_diff('month', month_start, max(month_start) OVER ()) AS age
                  FROM counted_complaints WHERE product IS NOT NULL AND issue IS NOT NULL)
            WHERE age BETWEEN 1 AND 15
            GROUP BY ALL))
