-- The complaints after each revised id is replaced by its latest update.
-- uses: clean_complaints, raw_updates
SELECT complaint_id, day AS date_received, product, issue, company, company_response, timely_response, update_id,
       if(complaint_id IN (SELECT complaint_id FROM complaints), 'updated', 'inserted') AS merge_action
FROM raw_updates AS u
LEFT JOIN day_readings ON text = u.date_received
WHERE complaint_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY extracted_at DESC, update_id DESC) = 1
UNION ALL
SELECT complaint_id, date_received, product, issue, company, company_response, timely_response, NULL, 'kept'
FROM clean_complaints ANTI JOIN raw_updates USING (complaint_id)
