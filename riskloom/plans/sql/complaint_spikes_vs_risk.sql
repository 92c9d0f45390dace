-- Complaint spikes beside the high-risk rate of the linked loans.
-- uses: complaint_spikes, linked_loans
SELECT * REPLACE (coalesce(mapped_loans, 0) AS mapped_loans)
FROM complaint_spikes
LEFT JOIN (SELECT product, count(*) AS mapped_loans, avg(high_risk_flag) AS high_risk_rate
           FROM linked_loans GROUP BY ALL) USING (product)
