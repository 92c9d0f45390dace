-- The accepted complaint records, typed.
-- uses: accepted_records
SELECT file_id,
       try_cast(regexp_extract(field['Complaint ID'], '^\s*[+-]?\d+\s*$') AS BIGINT) AS complaint_id,
       days[1] AS date_received,
       field['Product'] AS product,
       field['Sub-product'] AS sub_product,
       field['Issue'] AS issue,
       field['Sub-issue'] AS sub_issue,
       field['Consumer complaint narrative'] AS complaint_narrative,
       field['Company public response'] AS company_public_response,
       field['Company'] AS company,
       field['State'] AS state,
       field['ZIP code'] AS zip_code,
       field['Tags'] AS tags,
       field['Consumer consent provided?'] AS consumer_consent_provided,
       field['Submitted via'] AS submitted_via,
       days[2] AS date_sent_to_company,
       field['Company response to consumer'] AS company_response,
       field['Timely response?'] AS timely_response,
       field['Consumer disputed?'] AS consumer_disputed
FROM (SELECT *,
             [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/(\d\d){1,2}')
                        AND NOT contains(text, '0000')
                   THEN try_strptime(regexp_replace(text, '/(\d\d)$', '/20\1'), ['%Y-%m-%d', '%m/%d/%Y'])
              END::DATE FOR text IN [field['Date received'], field['Date sent to company']]] AS days
      FROM accepted_records WHERE dataset = 'complaint_files')
