-- All rows of the three macro series, with real dates and nulls.
-- uses: day_readings
SELECT dataset,
       day AS observation_date,
       CASE WHEN isfinite(value) THEN value END AS observed_value,
       date_trunc('month', day)::DATE AS month_start
FROM (SELECT 'macro_unrate' AS dataset, observation_date AS text, unrate AS value FROM macro_unrate
      UNION ALL SELECT 'macro_cpi', observation_date, cpaltt01usm657n FROM macro_cpi
      UNION ALL SELECT 'macro_dff', observation_date, dff FROM macro_dff)
LEFT JOIN day_readings USING (text)
