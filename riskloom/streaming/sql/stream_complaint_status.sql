-- The first and latest response of each revised complaint.
-- uses: raw_updates
SELECT complaint_id, update_id, product, company_response,
       first_value(company_response) OVER history AS first_response,
       company_response IS DISTINCT FROM first_response AS response_changed,
       row_number() OVER history AS n_updates
FROM raw_updates
WHERE complaint_id IS NOT NULL
WINDOW history AS (PARTITION BY complaint_id ORDER BY extracted_at, update_id)
QUALIFY n_updates = count(*) OVER (PARTITION BY complaint_id)
