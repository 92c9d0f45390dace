-- Lending risk and complaints per state and year.
-- uses: clean_loans, counted_complaints
SELECT coalesce(state, 'Unknown') AS state, year(day)::INT AS year, count(high_risk_flag) AS loan_count,
       sum(amount)::DOUBLE AS exposure, avg(high_risk_flag) AS high_risk_rate,
       count(complaint_id) AS complaints_count,
       1000 * count(complaint_id) / nullif(count(high_risk_flag), 0) AS complaints_per_1000_loans
FROM (SELECT state, issue_month_start AS day, amount, high_risk_flag FROM clean_loans
      UNION ALL BY NAME SELECT state, date_received AS day, complaint_id FROM counted_complaints)
WHERE day IS NOT NULL
GROUP BY ALL
