-- Headline figures of the loan book.
-- uses: clean_loans
SELECT loan_count, total::DOUBLE AS total_exposure, high::DOUBLE AS high_risk_exposure,
       (2000000 * high + 100 * total)::HUGEINT // nullif(200 * total, 0)::HUGEINT / 1e4 AS high_risk_exposure_pct
FROM (SELECT count(*) AS loan_count, sum(amount) AS total, sum(if(high_risk_flag = 1, amount, 0)) AS high
      FROM clean_loans)
