-- uses: first_year_cohort
-- Spearman rank correlation of every ordered pair of numeric cohort columns over the rows where both are
-- present (NULL and NaN are missing); tied values share their average rank within the pair's rows.
WITH long AS (
SELECT * FROM (
SELECT client_id, 'annual_volume' AS col, CAST(annual_volume AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'annual_fcl_volume' AS col, CAST(annual_fcl_volume AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'annual_air_volume' AS col, CAST(annual_air_volume AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'annual_lcl_volume' AS col, CAST(annual_lcl_volume AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'reported_shipments' AS col, CAST(reported_shipments AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'reported_teu' AS col, CAST(reported_teu AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'reported_indirect_teu' AS col, CAST(reported_indirect_teu AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'shipment_count' AS col, CAST(shipment_count AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'net_revenue' AS col, CAST(net_revenue AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'revenue' AS col, CAST(revenue AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'cost' AS col, CAST(cost AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'prior_teu' AS col, CAST(prior_teu AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'prior_indirect_teu' AS col, CAST(prior_indirect_teu AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'prior_indirect_share' AS col, CAST(prior_indirect_share AS DOUBLE) AS v FROM first_year_cohort
UNION ALL
SELECT client_id, 'prior_value' AS col, CAST(prior_value AS DOUBLE) AS v FROM first_year_cohort
) AS u WHERE v IS NOT NULL AND NOT isnan(v)
), pairs AS (
  SELECT x.col AS col_a, y.col AS col_b, x.v AS va, y.v AS vb
  FROM long AS x JOIN long AS y ON x.client_id = y.client_id
), ranked AS (
  SELECT col_a, col_b,
         rank() OVER (PARTITION BY col_a, col_b ORDER BY va) + (count(*) OVER (PARTITION BY col_a, col_b, va) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY col_a, col_b ORDER BY vb) + (count(*) OVER (PARTITION BY col_a, col_b, vb) - 1) / 2.0 AS rb
  FROM pairs
), scored AS (
  SELECT col_a, col_b, count(*) AS pair_rows,
         CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
  FROM ranked GROUP BY col_a, col_b
), names AS (
  SELECT * FROM (VALUES ('annual_volume'), ('annual_fcl_volume'), ('annual_air_volume'), ('annual_lcl_volume'), ('reported_shipments'), ('reported_teu'), ('reported_indirect_teu'), ('shipment_count'), ('net_revenue'), ('revenue'), ('cost'), ('prior_teu'), ('prior_indirect_teu'), ('prior_indirect_share'), ('prior_value')) AS t(col)
)
SELECT a.col AS col_a, b.col AS col_b, CAST(s.rho AS DOUBLE) AS rho, CAST(coalesce(s.pair_rows, 0) AS BIGINT) AS pair_rows
FROM names AS a JOIN names AS b ON TRUE
LEFT JOIN scored AS s ON s.col_a = a.col AND s.col_b = b.col
