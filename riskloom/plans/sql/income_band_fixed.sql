-- Each loan's band by fixed income limits.
-- uses: clean_loans
SELECT row_id, annual_income,
       CASE WHEN annual_income > 120000 THEN 'High'
            WHEN annual_income > 80000 THEN 'Upper-Mid'
            WHEN annual_income > 40000 THEN 'Lower-Mid'
            WHEN annual_income > 0 THEN 'Low' END AS income_band
FROM clean_loans
