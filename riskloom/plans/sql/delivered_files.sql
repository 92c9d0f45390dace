-- Each delivered file as its header and its records, both cut into fields.
SELECT dataset, file_id, lines[1] AS header, lines[2:] AS records
FROM (SELECT dataset, file_id,
             [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")*[^,]*),', 1)]
              FOR line IN regexp_extract_all(ltrim(body, chr(65279)),
                                             '(?:"[^"]*")*[^,\r\n]*(?:,(?:"[^"]*")*[^,\r\n]*)*')
              IF line <> ''] AS lines
      FROM (SELECT 'loan_files' AS dataset, * FROM loan_files
            UNION ALL SELECT 'complaint_files', * FROM complaint_files))
