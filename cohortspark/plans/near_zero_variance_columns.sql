-- uses: constant_impute
-- One-hot features dropped as constant, or with frequency ratio above 19 and under 10% unique values.
WITH long AS (
  SELECT client_id, 'own_industry' AS col, own_industry AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'vendor_industry' AS col, vendor_industry AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'sector' AS col, sector AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'territory' AS col, territory AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'lead_source' AS col, lead_source AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'partners' AS col, partners AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'uses_ecommerce' AS col, uses_ecommerce AS value FROM constant_impute
  UNION ALL
  SELECT client_id, 'has_other_partners' AS col, has_other_partners AS value FROM constant_impute
), n AS (
  SELECT count(*) AS n FROM constant_impute
), levels AS (
  SELECT col || '_' || value AS feature, count(*) AS c FROM long GROUP BY col, value
), stats AS (
  SELECT feature, c, n,
         CASE WHEN c < n THEN 2 ELSE 1 END AS n_distinct,
         CASE WHEN c < n THEN CAST(greatest(c, n - c) AS DOUBLE) / least(c, n - c) END AS freq_ratio,
         100.0 * (CASE WHEN c < n THEN 2 ELSE 1 END) / n AS percent_unique
  FROM levels CROSS JOIN n
)
SELECT feature, CAST(n_distinct AS BIGINT) AS n_distinct, freq_ratio, percent_unique
FROM stats
WHERE n_distinct = 1 OR (freq_ratio > 19 AND percent_unique < 10)
