-- Control totals of the loan fact by month and status.
-- uses: clean_loans
SELECT issue_month_start, loan_status, count(*) AS loan_count,
       sum(high_risk_flag)::BIGINT AS high_risk_loans, sum(loan_amount) AS total_amount
FROM clean_loans
GROUP BY ALL
