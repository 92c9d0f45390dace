-- New loans per month and risk band, with their change and growth.
-- uses: clean_loans
SELECT month_start, risk_band, loan_count, loan_count - previous AS mom_change,
       sign(mom_change) * ((20000 * abs(mom_change) + previous) // (2 * previous)) / 1e4 AS mom_growth_rate
FROM (SELECT issue_month_start AS month_start, risk_band, count(*) AS loan_count,
             lag(count(*)) OVER (PARTITION BY risk_band ORDER BY issue_month_start) AS previous
      FROM clean_loans WHERE issue_month_start IS NOT NULL GROUP BY issue_month_start, risk_band)
