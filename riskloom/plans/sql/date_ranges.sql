-- The first and last readable date of the complaints and of each series.
-- uses: clean_complaints, macro_diagnostics
SELECT dataset, first_date, last_date FROM macro_diagnostics
UNION ALL SELECT 'complaints', min(date_received), max(date_received) FROM clean_complaints
