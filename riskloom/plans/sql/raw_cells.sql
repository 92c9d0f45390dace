-- Every value of the five raw inputs as text, null where it is missing.
-- uses: raw_loans, raw_complaints, null_tokens
SELECT dataset, column_name, CASE WHEN NOT list_contains((SELECT tokens FROM null_tokens), cell) THEN cell END AS cell
FROM (SELECT 'loans' AS dataset, *
      FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_loans) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'complaints', *
      FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_complaints)
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT dataset, unnest(['observation_date', name]), unnest([day, if(isfinite(value), value::VARCHAR, NULL)])
      FROM (SELECT 'macro_unrate', 'unrate', * FROM macro_unrate
            UNION ALL SELECT 'macro_cpi', 'cpaltt01usm657n', * FROM macro_cpi
            UNION ALL SELECT 'macro_dff', 'dff', * FROM macro_dff) AS series(dataset, name, day, value))
