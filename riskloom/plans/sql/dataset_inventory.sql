-- The shape of each raw input.
-- uses: column_profile
SELECT dataset, n_rows, count(*)::INT AS n_columns FROM column_profile GROUP BY ALL
