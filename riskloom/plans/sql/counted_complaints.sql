-- The complaints that have an id and a date received.
-- uses: clean_complaints
SELECT * FROM clean_complaints WHERE complaint_id IS NOT NULL AND date_received IS NOT NULL
