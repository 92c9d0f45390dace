-- The macro observations of the first quarter of 2018.
-- uses: macro_observations
SELECT dataset, observation_date, observed_value
FROM macro_observations
WHERE observation_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
