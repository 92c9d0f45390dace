-- What is loaded and rejected from each complaint file.
-- uses: validate_raw_files, ingest_complaint_files
SELECT f.file_id, status = 'ok' AS accepted, count(r.file_id) AS rows_loaded,
       n_records - count(r.file_id) AS rows_rejected,
       min(date_received) AS first_received, max(date_received) AS last_received
FROM validate_raw_files AS f
LEFT JOIN ingest_complaint_files AS r ON r.file_id = f.file_id
WHERE dataset = 'complaint_files'
GROUP BY f.file_id, status, n_records
