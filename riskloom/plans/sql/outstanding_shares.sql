-- Each loan's balance over its amount, rounded half away from zero to four decimals.
-- uses: clean_loans
SELECT row_id, sign(owed) * ((20000 * abs(owed) + lent) // nullif(2 * lent, 0)) / 1e4 AS outstanding_share
FROM (SELECT row_id, (100 * try_cast(balance::VARCHAR AS DECIMAL(14, 2)))::HUGEINT AS owed,
             (100 * amount)::HUGEINT AS lent
      FROM clean_loans)
