-- Lending, risk and macro context per issue month. Rates are rounded half-up by integer division.
-- uses: clean_loans, fact_macro_monthly
SELECT month_start,
       year(month_start)::INT AS year,
       month(month_start)::INT AS month,
       n AS loan_count,
       total::DOUBLE AS total_exposure,
       high::DOUBLE AS high_risk_exposure,
       (2000000 * high + 100 * total)::HUGEINT // nullif(200 * total, 0)::HUGEINT / 1e4 AS high_risk_exposure_pct,
       ((2000 * rates)::HUGEINT + rated) // (2 * rated) / 1e3 AS avg_interest_rate,
       (20000 * flagged + n) // (2 * n) / 1e4 AS behavioral_risk_rate,
       unemployment_rate::VARCHAR::DECIMAL(18, 3)::DOUBLE AS unemployment_rate,
       cpi_inflation_proxy::VARCHAR::DECIMAL(18, 4)::DOUBLE AS cpi_proxy,
       fed_funds_rate_avg::VARCHAR::DECIMAL(18, 3)::DOUBLE AS fed_funds_rate
FROM (SELECT issue_month_start AS month_start, count(*) AS n, sum(amount) AS total,
             sum(if(high_risk_flag = 1, amount, 0)) AS high, sum(rate) AS rates, count(rate) AS rated,
             sum(behavioral_risk_flag) AS flagged
      FROM clean_loans GROUP BY ALL)
LEFT JOIN fact_macro_monthly USING (month_start)
