-- The ten commonest loan statuses, null among them.
-- uses: raw_loans
SELECT loan_status AS label, count(*) AS n_rows
FROM raw_loans
GROUP BY ALL
ORDER BY n_rows DESC, label NULLS LAST
LIMIT 10
