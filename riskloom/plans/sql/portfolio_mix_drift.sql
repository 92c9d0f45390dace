-- The population stability index of five attributes from quarter to quarter.
-- uses: clean_loans
WITH labels AS (
    SELECT attribute_name, issue_quarter, coalesce(label, 'Unknown') AS label, count(*) AS n
    FROM (SELECT *, printf('%04dQ%d', year(issue_month_start), quarter(issue_month_start)) AS issue_quarter
          FROM clean_loans WHERE issue_month_start IS NOT NULL)
    UNPIVOT INCLUDE NULLS (
        label FOR attribute_name IN (sub_grade, loan_purpose, homeownership, verified_income, state))
    GROUP BY ALL
),
mixes AS (
    SELECT attribute_name, issue_quarter, sum(n)::BIGINT AS loan_count, map(list(label), list(n)) AS mix
    FROM labels GROUP BY ALL
),
pairs AS (
    SELECT *, lag(issue_quarter) OVER calendar AS previous_quarter, lag(mix) OVER calendar AS previous_mix,
           lag(loan_count) OVER calendar AS previous_count
    FROM mixes WINDOW calendar AS (PARTITION BY attribute_name ORDER BY issue_quarter)
)
SELECT attribute_name, issue_quarter, loan_count, previous_quarter,
       sum((a - b) * ln(a / b)) FILTER (previous_quarter IS NOT NULL) AS stability_index
FROM (SELECT *, greatest(mix[label] / loan_count, 1e-4) AS a, greatest(previous_mix[label] / previous_count, 1e-4) AS b
      FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(mix), map_keys(previous_mix)))) AS label FROM pairs))
GROUP BY ALL
