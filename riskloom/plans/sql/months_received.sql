-- Complaints per day, with its month.
-- uses: clean_complaints
SELECT date_received, month_start, count(*) AS n_rows FROM clean_complaints GROUP BY ALL
