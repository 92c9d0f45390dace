-- Each loan once for every complaint product that its purpose is linked to.
-- uses: clean_loans
SELECT product, issue_month_start, high_risk_flag
FROM clean_loans JOIN (SELECT DISTINCT * FROM product_crosswalk) USING (loan_purpose)
