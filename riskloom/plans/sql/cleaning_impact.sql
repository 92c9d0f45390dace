-- Missing and discarded loan values per delivery month.
-- uses: raw_loans, clean_loans
SELECT load_month, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (unusable AND NOT missing) AS n_invalid, avg((NOT unusable)::INT) AS usable_share
FROM (SELECT date_trunc('month', r.loaded_at)::DATE AS load_month,
             unnest(['issue_month', 'loan_amount', 'interest_rate', 'annual_income', 'grade']) AS column_name,
             unnest([r.issue_month IS NULL, r.loan_amount IS NULL, r.interest_rate IS NULL,
                     r.annual_income IS NULL, r.grade IS NULL]) AS missing,
             unnest([c.issue_month_start IS NULL, c.loan_amount IS NULL, c.interest_rate IS NULL,
                     c.annual_income IS NULL, c.grade_score IS NULL]) AS unusable
      FROM raw_loans AS r JOIN clean_loans AS c USING (row_id))
GROUP BY ALL
