-- uses: first_year_cohort
-- Description of d = net_revenue - (revenue - cost) over the cohort.
WITH d AS (
  SELECT CAST(net_revenue - (revenue - cost) AS DOUBLE) AS d FROM first_year_cohort
)
SELECT count(d) AS n, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min,
       quantile_cont(d, 0.25) AS q25, quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.75) AS q75, max(d) AS max
FROM d
