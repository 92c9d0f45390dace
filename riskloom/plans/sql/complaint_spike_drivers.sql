-- Each label's part in the excess of a complaint spike over its baseline.
-- uses: complaint_spikes, counted_complaints
WITH spikes AS (
    SELECT s.month_start, s.product, count(*) AS months
    FROM complaint_spikes AS s
    JOIN complaint_spikes AS w
      ON w.product = s.product AND date_diff('month', w.month_start, s.month_start) BETWEEN 1 AND 6
    WHERE s.is_spike GROUP BY ALL
), labels AS (
    SELECT s.month_start, s.product, months, attribute_name, coalesce(label, 'Unknown') AS label,
           count(*) FILTER (date_received >= s.month_start) AS n,
           count(*) FILTER (date_received < s.month_start) AS earlier
    FROM spikes AS s
    JOIN (FROM counted_complaints
          UNPIVOT INCLUDE NULLS (label FOR attribute_name IN (company, issue, sub_product, state))) AS c
      ON c.product = s.product AND date_diff('month', date_received, s.month_start) BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT month_start, product, attribute_name, label, n AS complaints_count, earlier / months AS baseline,
       (n * months - earlier) / sum(n * months - earlier) OVER spike AS excess_share,
       rank() OVER (spike ORDER BY n * months - earlier DESC)::INT AS driver_rank
FROM labels
WINDOW spike AS (PARTITION BY month_start, product, attribute_name)
