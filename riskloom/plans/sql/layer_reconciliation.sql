-- Raw rows against reported rows, month by month.
-- uses: clean_loans, loadable_loans, clean_complaints, fact_complaints_monthly, fact_complaints_by_product_month
SELECT month_start, coalesce(sum(COLUMNS(* EXCLUDE (month_start))), 0)::BIGINT AS "\0"
FROM (SELECT issue_month_start AS month_start, 1 AS loan_rows FROM clean_loans
      UNION ALL BY NAME
      SELECT issue_month_start AS month_start, 1 AS loans_loaded FROM loadable_loans
      UNION ALL BY NAME
      SELECT month_start, 1 AS complaint_rows, (complaint_id IS NULL)::INT AS without_id,
             (complaint_id IS NOT NULL AND product IS NULL)::INT AS without_product
      FROM clean_complaints
      UNION ALL BY NAME
      SELECT month_start, complaints_count AS monthly_count FROM fact_complaints_monthly
      UNION ALL BY NAME
      SELECT month_start, complaints_count AS product_count
      FROM fact_complaints_by_product_month WHERE length(product) <= 100)
GROUP BY month_start
