-- uses: simple_model_rows
-- Least squares on ln(revenue) over positive revenues; predictions exponentiate the fit.
WITH r AS (
  SELECT client_id, y, ln(y) AS ly, x1, x2 FROM simple_model_rows WHERE y > 0
), s AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2, avg(ly) AS my,
         covar_pop(x1, x1) * count(*) AS s11, covar_pop(x1, x2) * count(*) AS s12,
         covar_pop(x2, x2) * count(*) AS s22, covar_pop(x1, ly) * count(*) AS s1y,
         covar_pop(x2, ly) * count(*) AS s2y
  FROM r
), fit AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS w1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS w2, m1, m2, my
  FROM s
)
SELECT r.client_id, r.y AS revenue,
       exp(fit.my - fit.w1 * fit.m1 - fit.w2 * fit.m2 + fit.w1 * r.x1 + fit.w2 * r.x2) AS prediction
FROM r CROSS JOIN fit
