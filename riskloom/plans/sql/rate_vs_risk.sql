-- Mean rate, high-risk rate and exposure per purpose and term.
-- uses: clean_loans
SELECT coalesce(loan_purpose, 'Unknown') AS loan_purpose, coalesce(term_bucket, 'Unknown') AS term_bucket,
       count(*) AS loan_count, avg(rate) AS avg_interest_rate, avg(high_risk_flag) AS high_risk_rate,
       sum(amount)::DOUBLE AS exposure
FROM clean_loans
GROUP BY ALL
