-- The date that each text in the complaints' date columns is read as.
-- uses: raw_complaints, day_readings
SELECT column_name, label, count(*) AS n_rows, day AS parsed_date
FROM (FROM raw_complaints UNPIVOT INCLUDE NULLS (label FOR column_name IN (date_received, date_sent_to_company)))
LEFT JOIN day_readings ON text = label
GROUP BY ALL
