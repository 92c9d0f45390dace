-- Troubled loans by year of issue, risk band and behavioural flag.
-- uses: clean_loans
SELECT year(issue_month_start)::INT AS issue_year, risk_band, behavioral_risk_flag, count(*) AS loan_count,
       count(loan_status) AS known_loans, count(*) FILTER (troubled) AS troubled_loans,
       avg(troubled::INT) AS trouble_rate, coalesce(sum(balance) FILTER (troubled), 0) AS troubled_balance
FROM (SELECT *, loan_status IN ('Late', 'Default', 'Charged Off') AS troubled FROM clean_loans)
GROUP BY ALL
