-- The period that each loan file covers when its whole month column is read in one form.
-- uses: ingest_loan_files
WITH readings AS (
    SELECT file_id,
           try_strptime(regexp_extract(text, '^\d{4}-\d\d(-\d\d)?$'), ['%Y-%m-%d', '%Y-%m']) AS numbered,
           try_strptime(regexp_extract(text, '^[A-Za-z]{3}-\d{4}$'), '%b-%Y') AS named
    FROM (SELECT file_id, if(contains(issue_month, '0000'), NULL, issue_month) AS text FROM ingest_loan_files)
)
SELECT file_id, count(*) AS n_records, used_fallback, count(*) - count(month) AS n_unparsed,
       min(month) AS min_month, max(month) AS max_month
FROM (SELECT *, date_trunc('month', if(used_fallback, named, numbered))::DATE AS month
      FROM (SELECT *, avg((numbered IS NULL)::INT) OVER (PARTITION BY file_id) > 0.25 AS used_fallback
            FROM readings))
GROUP BY ALL
