-- Correlation of a product's complaints with the high-risk rate of linked loans 0 to 6 months later.
-- uses: fact_complaints_by_product_month, linked_loans
SELECT c.product, lag_months::INT AS lag_months, count(share) AS n_months,
       nullif(corr(complaints_count, share), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, unnest(range(7)) AS lag_months FROM fact_complaints_by_product_month) AS c
LEFT JOIN (SELECT product, issue_month_start, avg(high_risk_flag) AS share FROM linked_loans GROUP BY ALL) AS l
       ON l.product = c.product AND l.issue_month_start = c.month_start + to_months(lag_months::INT)
GROUP BY ALL
