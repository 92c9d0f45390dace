-- Size, date range and completeness of each series, and its rows in the first quarter of 2018.
-- uses: macro_observations
SELECT s.dataset,
       value_column,
       count(o.dataset) AS n_rows,
       min(observation_date) AS first_date,
       max(observation_date) AS last_date,
       round_even(10000 * count(observed_value) / nullif(count(o.dataset), 0), 0) / 100 AS non_null_pct,
       count(*) FILTER (observation_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') AS window_rows
FROM (VALUES ('macro_unrate', 'unrate'), ('macro_cpi', 'cpaltt01usm657n'), ('macro_dff', 'dff'))
    AS s(dataset, value_column)
LEFT JOIN macro_observations AS o ON o.dataset = s.dataset
GROUP BY ALL
