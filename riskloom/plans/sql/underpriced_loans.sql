-- Loans priced more than two points below the median of their grade and quarter.
-- uses: clean_loans
SELECT row_id, issue_quarter, grade_clean, rate::DOUBLE AS interest_rate, peer_count,
       middle::DOUBLE AS peer_median, (middle - rate)::DOUBLE AS shortfall
FROM (SELECT *, printf('%04dQ%d', year(issue_month_start), quarter(issue_month_start)) AS issue_quarter,
             count(*) OVER peers AS peer_count,
             median((rate * 10000::BIGINT)::BIGINT) OVER peers::BIGINT * 0.0001 AS middle
      FROM clean_loans
      WHERE issue_month_start IS NOT NULL AND rate IS NOT NULL AND grade_score IS NOT NULL
      WINDOW peers AS (PARTITION BY date_trunc('quarter', issue_month_start), grade_clean))
WHERE middle - rate > 2
