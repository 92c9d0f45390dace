-- The columns of the five raw inputs, with their positions and Spark's names for their types.
SELECT dataset, column_name, column_position::INT AS column_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type
FROM (SELECT 'loans' AS dataset, row_number() OVER () AS column_position, * FROM (DESCRIBE loans)
      UNION ALL SELECT 'complaints', row_number() OVER (), * FROM (DESCRIBE complaints)
      UNION ALL SELECT 'macro_unrate', row_number() OVER (), * FROM (DESCRIBE macro_unrate)
      UNION ALL SELECT 'macro_cpi', row_number() OVER (), * FROM (DESCRIBE macro_cpi)
      UNION ALL SELECT 'macro_dff', row_number() OVER (), * FROM (DESCRIBE macro_dff))
