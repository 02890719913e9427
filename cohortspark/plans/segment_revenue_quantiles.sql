-- uses: first_year_cohort
-- Exact linear-interpolated 2% and 98% net revenue quantiles per raw segment.
SELECT segment, count(*) AS row_count,
       quantile_cont(CAST(net_revenue AS DOUBLE), 0.02) AS q02,
       quantile_cont(CAST(net_revenue AS DOUBLE), 0.98) AS q98
FROM first_year_cohort
WHERE segment IS NOT NULL AND net_revenue IS NOT NULL
GROUP BY segment
