-- The id and day of every dated complaint.
-- uses: clean_complaints
SELECT complaint_id, date_received FROM clean_complaints WHERE date_received IS NOT NULL
