-- The latest month's complaints and their change.
-- uses: complaints_monthly
SELECT * FROM complaints_monthly WHERE month_start = (SELECT max(month_start) FROM complaints_monthly)
