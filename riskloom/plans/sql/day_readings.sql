-- Every text in a date column, with the day that it is read as.
SELECT text,
       CASE WHEN regexp_matches(text, '^0000|0000$') THEN NULL
            WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/(\d{2}|\d{4})')
                THEN try_strptime(regexp_replace(text, '/(\d{2})$', '/20\1'), '%m/%d/%Y')
       END::DATE AS day
FROM (SELECT unnest([date_received, date_sent_to_company]) AS text FROM complaints
      UNION SELECT date_received FROM complaint_updates
      UNION SELECT observation_date FROM macro_unrate
      UNION SELECT observation_date FROM macro_cpi
      UNION SELECT observation_date FROM macro_dff
      UNION SELECT observation_date FROM macro_revisions)
