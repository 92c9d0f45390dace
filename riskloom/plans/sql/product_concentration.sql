-- Loan purposes ranked by exposure, with their shares.
-- uses: clean_loans
SELECT loan_purpose, loan_count, total::DOUBLE AS exposure, high::DOUBLE AS high_risk_exposure,
       total / nullif(sum(total) OVER (), 0) AS exposure_share,
       high / nullif(sum(high) OVER (), 0) AS high_risk_share,
       rank() OVER (ORDER BY total DESC NULLS LAST)::INT AS exposure_rank
FROM (SELECT coalesce(loan_purpose, 'Unknown') AS loan_purpose, count(*) AS loan_count, sum(amount) AS total,
             sum(if(high_risk_flag = 1, amount, 0)) AS high
      FROM clean_loans GROUP BY ALL)
