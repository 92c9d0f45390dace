-- The 15 loan columns that are missing most often.
-- uses: column_profile
SELECT column_name, missing_pct
FROM column_profile
WHERE dataset = 'loans'
ORDER BY missing_pct DESC, column_name
LIMIT 15
