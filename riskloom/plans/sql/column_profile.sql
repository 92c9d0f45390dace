-- How much of each raw column is missing.
-- uses: raw_columns, raw_cells
SELECT c.*, count(v.dataset) AS n_rows, count(v.dataset) - count(cell) AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM raw_columns AS c
LEFT JOIN raw_cells AS v ON v.dataset = c.dataset AND v.column_name = c.column_name
GROUP BY c.dataset, c.column_name, column_position, data_type
