-- The ids that were delivered more than once.
-- uses: clean_complaints, complaints_processed
SELECT complaint_id, count(*) AS n_rows, n_versions,
       min(loaded_at)::DATE AS first_loaded, max(loaded_at)::DATE AS last_loaded
FROM clean_complaints
JOIN (SELECT complaint_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM complaints_processed) GROUP BY ALL) USING (complaint_id)
GROUP BY ALL
HAVING count(*) > 1
