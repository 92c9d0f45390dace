-- Every month that occurs in a fact.
-- uses: clean_loans, fact_macro_monthly, fact_complaints_monthly
SELECT issue_month_start AS month_start FROM clean_loans WHERE issue_month_start IS NOT NULL
UNION SELECT month_start FROM fact_macro_monthly
UNION SELECT month_start FROM fact_complaints_monthly
