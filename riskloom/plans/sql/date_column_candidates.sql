-- How many values of each text column are dates.
-- uses: raw_columns, raw_cells
SELECT dataset, column_name, column_name ILIKE '%date%' AS name_has_date,
       count(cell) AS n_present, count(day) AS n_parsed, 100 * n_parsed / nullif(n_present, 0) AS parse_pct,
       min(day) AS first_date, max(day) AS last_date
FROM raw_columns
LEFT JOIN (
    SELECT *,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d(-\d\d)?|[A-Za-z]{3}-\d{4}|\d\d?/\d\d?/(\d\d){1,2}')
                     AND NOT contains(cell, '0000')
                THEN try_strptime(regexp_replace(cell, '/(\d\d)$', '/20\1'),
                                  ['%Y-%m-%d', '%Y-%m', '%b-%Y', '%m/%d/%Y'])
           END::DATE AS day
    FROM raw_cells
) USING (dataset, column_name)
WHERE data_type = 'string'
GROUP BY dataset, column_name
