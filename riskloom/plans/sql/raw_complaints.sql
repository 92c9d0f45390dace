-- Complaints with missing values as nulls.
-- uses: null_tokens
SELECT list_filter([COLUMNS(* EXCLUDE (tokens))], lambda x: NOT list_contains(tokens, x::VARCHAR))[1] AS "\0"
FROM (SELECT *, (SELECT tokens FROM null_tokens) AS tokens FROM complaints)
