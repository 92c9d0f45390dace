-- The macro observations from the loans' first month to the end of their last.
-- uses: macro_observations, loan_period
SELECT *
FROM macro_observations
WHERE month_start BETWEEN (SELECT min_month FROM loan_period) AND (SELECT max_month FROM loan_period)
