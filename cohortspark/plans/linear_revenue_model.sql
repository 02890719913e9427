-- uses: simple_model_rows
-- Least squares of revenue on annual volume and look-back value from centred sums, with in-sample R-squared.
WITH s AS (
  SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         covar_pop(x1, x1) * count(*) AS s11, covar_pop(x1, x2) * count(*) AS s12,
         covar_pop(x2, x2) * count(*) AS s22, covar_pop(x1, y) * count(*) AS s1y,
         covar_pop(x2, y) * count(*) AS s2y
  FROM simple_model_rows
), w AS (
  SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS w1,
            (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS w2
  FROM s
), fit AS (
  SELECT w1, w2, my - w1 * m1 - w2 * m2 AS b FROM w
), r AS (
  SELECT 1 - sum((r.y - (fit.b + fit.w1 * r.x1 + fit.w2 * r.x2)) ^ 2) / sum((r.y - (SELECT my FROM s)) ^ 2) AS r2
  FROM simple_model_rows r CROSS JOIN fit
)
SELECT 'intercept' AS term, b AS coefficient, (SELECT r2 FROM r) AS r2 FROM fit
UNION ALL SELECT 'annual_volume', w1, (SELECT r2 FROM r) FROM fit
UNION ALL SELECT 'prior_value', w2, (SELECT r2 FROM r) FROM fit
