-- The rows and total count of each dashboard extract.
-- uses: executive_kpis, behavioral_indicators, unemployment_overlay
-- uses: income_grade_heatmap, product_concentration, rate_vs_risk
-- uses: complaints_latest_mom, complaint_concentration, complaint_intensity, complaint_trend
SELECT extract_name, dashboard, row_count, coalesce(total, 0)::BIGINT AS total_count
FROM (SELECT 'executive_kpis', 'executive', count(*), sum(loan_count) FROM executive_kpis
      UNION ALL SELECT 'behavioral_indicators', 'executive', count(*), sum(loan_count) FROM behavioral_indicators
      UNION ALL SELECT 'unemployment_overlay', 'executive', count(*), sum(loan_count) FROM unemployment_overlay
      UNION ALL SELECT 'income_grade_heatmap', 'segmentation', count(*), sum(loan_count) FROM income_grade_heatmap
      UNION ALL SELECT 'product_concentration', 'segmentation', count(*), sum(loan_count) FROM product_concentration
      UNION ALL SELECT 'rate_vs_risk', 'segmentation', count(*), sum(loan_count) FROM rate_vs_risk
      UNION ALL SELECT 'complaints_latest_mom', 'complaints', count(*), sum(complaints_count)
                FROM complaints_latest_mom
      UNION ALL SELECT 'complaint_concentration', 'complaints', count(*), sum(complaints_count)
                FROM complaint_concentration
      UNION ALL SELECT 'complaint_intensity', 'complaints', count(*), sum(complaints_count) FROM complaint_intensity
      UNION ALL SELECT 'complaint_trend', 'complaints', count(*), sum(complaints_count) FROM complaint_trend
) AS extracts(extract_name, dashboard, row_count, total)
