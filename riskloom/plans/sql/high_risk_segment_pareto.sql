-- Borrower segments by high-risk exposure, with their cumulative share.
-- uses: banded_loans
SELECT * EXCLUDE (high), high::DOUBLE AS high_risk_exposure,
       rank() OVER (ORDER BY high DESC)::INT AS segment_rank,
       sum(high) OVER (ORDER BY high DESC) / sum(high) OVER () AS cumulative_share
FROM (SELECT coalesce(homeownership, 'Unknown') AS homeownership,
             coalesce(verified_income, 'Unknown') AS verified_income,
             coalesce(income_band, 'Unknown') AS income_band,
             coalesce(emp_length_bucket, 'Unknown') AS emp_length_bucket,
             coalesce(state, 'Unknown') AS state,
             count(*) AS high_risk_loans, sum(amount) AS high
      FROM banded_loans WHERE high_risk_flag = 1 GROUP BY ALL)
WHERE high > 0
