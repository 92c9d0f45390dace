-- The records that may be loaded, each as a map from header name to field. Null tokens are null.
-- uses: delivered_files, null_tokens
SELECT dataset, file_id, header,
       map(header, list_resize([if(list_contains(tokens, f), NULL, f) FOR f IN fields], len(header))) AS field
FROM (SELECT dataset, file_id, header, unnest(records) AS fields, (SELECT tokens FROM null_tokens) AS tokens
      FROM delivered_files)
WHERE list_contains(header, if(dataset = 'loan_files', 'issue_month', 'Date received'))
  AND len(fields) <= len(header)
