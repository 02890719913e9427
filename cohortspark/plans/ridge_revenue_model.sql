-- uses: simple_model_rows
-- Ridge coefficients for each penalty: centred sums plus alpha on the diagonal, unpenalised intercept.
WITH s AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         covar_pop(x1, x1) * count(*) AS s11, covar_pop(x1, x2) * count(*) AS s12,
         covar_pop(x2, x2) * count(*) AS s22, covar_pop(x1, y) * count(*) AS s1y,
         covar_pop(x2, y) * count(*) AS s2y
  FROM simple_model_rows
), a AS (
  SELECT unnest([0.1, 0.5, 1.0, 2.0, 5.0, 10.0]) AS alpha
), w AS (
  SELECT alpha, m1, m2, my,
         ((s22 + alpha) * s1y - s12 * s2y) / ((s11 + alpha) * (s22 + alpha) - s12 * s12) AS w1,
         ((s11 + alpha) * s2y - s12 * s1y) / ((s11 + alpha) * (s22 + alpha) - s12 * s12) AS w2
  FROM s CROSS JOIN a
)
SELECT alpha, 'intercept' AS term, my - w1 * m1 - w2 * m2 AS coefficient FROM w
UNION ALL SELECT alpha, 'annual_volume', w1 FROM w
UNION ALL SELECT alpha, 'prior_value', w2 FROM w
