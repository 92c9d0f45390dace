-- Loans per issue month, with its calendar parts.
-- uses: clean_loans, dim_time
SELECT issue_month_start, count(*) AS n_rows, year, month, quarter
FROM clean_loans LEFT JOIN dim_time ON month_start = issue_month_start
GROUP BY ALL
