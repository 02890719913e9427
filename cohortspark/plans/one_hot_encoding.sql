-- uses: constant_impute
-- Long form: a 0/1 indicator per client, column and seen level.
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
), vocab AS (
  SELECT DISTINCT col, value AS level FROM long
)
SELECT l.client_id, v.col || '_' || v.level AS feature, CAST(l.value = v.level AS INTEGER) AS indicator
FROM long l JOIN vocab v ON v.col = l.col
