-- Frequencies of all loan and complaint labels.
-- uses: raw_columns, raw_cells
SELECT dataset, column_name, cell AS label, count(*) AS n_rows,
       rank() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC)::INT AS label_rank
FROM raw_cells JOIN raw_columns USING (dataset, column_name)
WHERE dataset IN ('loans', 'complaints')
  AND data_type = 'string'
  AND column_name NOT IN ('issue_month', 'date_received', 'date_sent_to_company', 'complaint_narrative')
GROUP BY dataset, column_name, cell
