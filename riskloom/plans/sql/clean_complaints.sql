-- Complaints with real dates and the month received.
-- uses: raw_complaints, day_readings
SELECT c.* REPLACE (received.day AS date_received, sent.day AS date_sent_to_company),
       date_trunc('month', received.day)::DATE AS month_start
FROM raw_complaints AS c
LEFT JOIN day_readings AS received ON received.text = c.date_received
LEFT JOIN day_readings AS sent ON sent.text = c.date_sent_to_company
