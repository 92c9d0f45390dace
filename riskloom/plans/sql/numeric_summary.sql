-- Descriptive statistics of every numeric loan column.
-- uses: raw_columns, raw_cells
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM raw_columns
LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS x FROM raw_cells) USING (dataset, column_name)
WHERE dataset = 'loans' AND data_type = 'double'
GROUP BY ALL
