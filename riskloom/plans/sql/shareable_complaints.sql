-- Complaints without their narrative and the consumer's details.
-- uses: clean_complaints
SELECT * EXCLUDE (complaint_narrative, tags, zip_code, month_start) FROM clean_complaints
