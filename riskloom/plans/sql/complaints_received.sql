-- The shareable complaints received since 2020.
-- uses: shareable_complaints
SELECT * FROM shareable_complaints WHERE date_received >= DATE '2020-01-01'
