-- Cleaned loans with their income band: by quartile, or by fixed limits if any edges coincide.
-- uses: clean_loans
SELECT * EXCLUDE (edges),
       CASE WHEN annual_income > edges[3] THEN 'High'
            WHEN annual_income > edges[2] THEN 'Upper-Mid'
            WHEN annual_income > edges[1] THEN 'Lower-Mid'
            WHEN annual_income > 0 THEN 'Low' END AS income_band
FROM (SELECT *,
             (SELECT CASE WHEN list_unique(q) = 5 THEN q[2:4] ELSE [40000, 80000, 120000] END
              FROM (SELECT quantile_cont(annual_income, [0, 0.25, 0.5, 0.75, 1]) AS q FROM clean_loans)) AS edges
      FROM clean_loans)
