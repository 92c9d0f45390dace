-- The macro fact over the revised series, with the revisions and loans behind each month.
-- uses: macro_observations, loan_period
WITH winners AS (
    SELECT 'macro_' || series_name AS dataset, day AS observation_date,
           CASE WHEN isfinite(revised_value) THEN revised_value END AS observed_value,
           date_trunc('month', day)::DATE AS month_start, revision_id
    FROM macro_revisions AS r JOIN day_readings ON text = r.observation_date
    WHERE series_name IN ('unrate', 'cpi', 'dff') AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_name, day ORDER BY released_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT month_start,
           avg(observed_value) FILTER (dataset = 'macro_unrate') AS unemployment_rate,
           avg(observed_value) FILTER (dataset = 'macro_cpi') AS cpi_inflation_proxy,
           avg(observed_value) FILTER (dataset = 'macro_dff') AS fed_funds_rate_avg,
           count(revision_id) AS revisions_applied
    FROM (FROM macro_observations ANTI JOIN winners USING (dataset, observation_date)
          UNION ALL BY NAME FROM winners)
    WHERE month_start BETWEEN (SELECT min_month FROM loan_period) AND (SELECT max_month FROM loan_period)
    GROUP BY month_start
    HAVING bool_or(dataset = 'macro_unrate')
)
SELECT *, (SELECT count(*) FROM clean_loans
           WHERE issue_month_start = month_start AND revisions_applied > 0) AS loans_restated
FROM revised
