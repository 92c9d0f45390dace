-- The header and record shapes of each delivered file.
-- uses: delivered_files
SELECT dataset, file_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, expected[1]) THEN 'missing_required'
            ELSE 'ok' END AS status,
       len([name FOR name IN expected IF NOT list_contains(names, name)])::INT AS absent_columns,
       len([name FOR name IN names IF NOT list_contains(expected, name)])::INT AS unknown_columns,
       len(records) AS n_records,
       len([fields FOR fields IN records IF len(fields) > len(header)]) AS long_records,
       len([fields FOR fields IN records IF len(fields) < len(header)]) AS short_records
FROM (SELECT *,
             [CASE name WHEN 'annual_inc' THEN 'annual_income' WHEN 'int_rate' THEN 'interest_rate'
                        WHEN 'loan_amnt' THEN 'loan_amount' ELSE name END
              FOR name IN coalesce(header, [])] AS names,
             if(dataset = 'loan_files',
                (SELECT list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (row_id, loaded_at) FROM loans)),
                ['Date received', 'Product', 'Sub-product', 'Issue', 'Sub-issue', 'Consumer complaint narrative',
                 'Company public response', 'Company', 'State', 'ZIP code', 'Tags', 'Consumer consent provided?',
                 'Submitted via', 'Date sent to company', 'Company response to consumer', 'Timely response?',
                 'Consumer disputed?', 'Complaint ID']) AS expected
      FROM delivered_files)
