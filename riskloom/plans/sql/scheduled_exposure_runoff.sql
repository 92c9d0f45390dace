-- What is lent, due and owed per month and risk band, from each loan's own annuity.
-- uses: clean_loans
WITH terms AS (
    SELECT *, interest_rate / 1200 AS r,
           try_cast(regexp_extract(lower(term), '^[\s\v\x{85}\pZ]*(\d{1,3})( months)?[\s\v\x{85}\pZ]*$', 1) AS INT) AS n
    FROM clean_loans
), payments AS (
    SELECT *, if(r = 0, loan_amount / n, loan_amount * r / (1 - pow(1 + r, -n))) AS payment, unnest(range(n + 1)) AS k
    FROM terms WHERE n > 0 AND r >= 0 AND loan_amount > 0 AND issue_month_start IS NOT NULL
), parts AS (
    SELECT *, if(k = 0, 0, payment / pow(1 + r, n - k + 1)) AS principal,
           if(r = 0, payment * (n - k), payment * (1 - pow(1 + r, k - n)) / r) AS owed
    FROM payments
)
SELECT (issue_month_start + to_months(k::INT))::DATE AS month_start, risk_band, count(*) FILTER (k < n) AS open_loans,
       sum(if(k = 0, loan_amount, 0)) AS originated, sum(principal) AS principal_due,
       sum(if(k = 0, 0, payment - principal)) AS interest_due, sum(owed) AS outstanding
FROM parts
GROUP BY ALL
