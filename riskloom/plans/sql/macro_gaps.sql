-- The loans that lack each macro value, by issue month.
-- uses: loan_macro_context
SELECT issue_month_start, column_name, count(*) AS loan_count
FROM loan_macro_context
UNPIVOT INCLUDE NULLS (x FOR column_name IN (unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg))
WHERE x IS NULL
GROUP BY ALL
