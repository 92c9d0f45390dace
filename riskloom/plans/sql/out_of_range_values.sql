-- The amounts, rates and incomes that cleaning discards.
-- uses: raw_loans
SELECT column_name, raw_value, count(*) AS n_rows
FROM raw_loans UNPIVOT (raw_value FOR column_name IN (loan_amount, interest_rate, annual_income))
WHERE if(column_name = 'interest_rate', raw_value < 0 OR raw_value > 100, raw_value <= 0)
GROUP BY ALL
