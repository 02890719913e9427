-- uses: first_year_cohort
-- Cohort clients strictly inside their raw segment's 2%..98% net revenue quantiles.
WITH q AS (
  SELECT segment,
         quantile_cont(CAST(net_revenue AS DOUBLE), 0.02) AS lo,
         quantile_cont(CAST(net_revenue AS DOUBLE), 0.98) AS hi
  FROM first_year_cohort
  WHERE segment IS NOT NULL AND net_revenue IS NOT NULL
  GROUP BY segment
)
SELECT c.client_id, c.segment, CAST(c.net_revenue AS DOUBLE) AS net_revenue
FROM first_year_cohort c
JOIN q ON q.segment = c.segment
WHERE CAST(c.net_revenue AS DOUBLE) > q.lo AND CAST(c.net_revenue AS DOUBLE) < q.hi
