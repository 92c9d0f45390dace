-- The combinations of status and risk band, numbered by first appearance.
-- uses: clean_loans
SELECT loan_status, risk_band, count(*) AS loan_count, row_number() OVER (ORDER BY min(row_id))::INT AS member_id
FROM clean_loans
GROUP BY loan_status, risk_band
