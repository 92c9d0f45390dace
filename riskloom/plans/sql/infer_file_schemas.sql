-- The inferred type of every column of every delivered file.
-- uses: delivered_files, null_tokens
WITH columns AS (
    SELECT dataset, file_id, header[place] AS column_name,
           [fields[place] FOR fields IN records IF len(fields) <= len(header)] AS cells,
           [cell FOR cell IN cells IF NOT list_contains(tokens, cell)] AS texts
    FROM (SELECT *, generate_subscripts(header, 1) AS place, (SELECT tokens FROM null_tokens) AS tokens
          FROM delivered_files)
), typed AS (
    SELECT *,
           CASE WHEN cells = [] THEN 'string'
                WHEN len(cells) = len([t FOR t IN texts IF regexp_full_match(t, ' *[+-]?\d+ *')]) THEN 'bigint'
                WHEN texts = [t FOR t IN texts IF regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]
                     THEN 'double'
                WHEN len(cells) = len([t FOR t IN texts IF lower(t) IN ('true', 'false')]) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           if(inferred_type IN ('bigint', 'double'), try_cast(texts AS DOUBLE[]), NULL) AS numbers
    FROM columns
)
SELECT dataset, file_id, column_name, inferred_type, len(texts) AS n_values, len(cells) - len(texts) AS n_missing,
       list_min(numbers) AS min_value, list_avg(numbers) AS mean_value, list_max(numbers) AS max_value,
       count(DISTINCT inferred_type) FILTER (texts <> []) OVER (PARTITION BY dataset, column_name)::INT AS n_types
FROM typed
