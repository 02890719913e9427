-- uses: first_year_cohort
-- The cleaning job, step by step, over the cohort table; a floating NaN counts as missing.
WITH sectored AS (
  SELECT c.*,
         coalesce(sc.sector, coalesce(vs.sector, c.vendor_industry), coalesce(os.sector, c.own_industry)) AS sector
  FROM first_year_cohort c
  LEFT JOIN sector_codes sc ON sc.code = substring(c.industry_code, 1, 2)
  LEFT JOIN vendor_sectors vs ON vs.vendor_industry = c.vendor_industry
  LEFT JOIN own_sectors os ON os.own_industry = c.own_industry
), territory_firsts AS (
  SELECT territory, bucket FROM (
    SELECT *, row_number() OVER (PARTITION BY territory ORDER BY bucket_order, bucket) AS rn FROM territory_buckets) b
  WHERE rn = 1
), lead_firsts AS (
  SELECT lead_source, bucket FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_source ORDER BY bucket_order, bucket) AS rn FROM lead_buckets) b
  WHERE rn = 1
), flagged AS (
  SELECT s.* EXCLUDE (territory, trade_role), tf.bucket AS territory,
         coalesce(contains(s.partners, 'CartForge') OR contains(s.partners, 'Shopwell Plus')
                  OR contains(s.partners, 'StoreLoom') OR contains(s.partners, 'Vendora Commerce'), false) AS uses_ecommerce,
         CASE WHEN s.trade_role = 'Importer and Exporter' THEN 'Importer & Exporter'
              WHEN s.trade_role = 'G' THEN NULL ELSE s.trade_role END AS trade_role
  FROM sectored s
  LEFT JOIN territory_firsts tf ON tf.territory = s.territory
  WHERE s.net_revenue IS NOT NULL
), mature AS (
  SELECT * FROM flagged
  WHERE anchor_ts >= TIMESTAMP '2021-01-01 00:00:00' - INTERVAL 1095 DAY
    AND anchor_ts < TIMESTAMP '2021-01-01 00:00:00' - INTERVAL 365 DAY
), q AS (
  SELECT segment,
         quantile_cont(CAST(net_revenue AS DOUBLE), 0.02) AS lo,
         quantile_cont(CAST(net_revenue AS DOUBLE), 0.98) AS hi
  FROM mature WHERE segment IS NOT NULL GROUP BY segment
), trimmed AS (
  SELECT m.* FROM mature m JOIN q ON q.segment = m.segment
  WHERE CAST(m.net_revenue AS DOUBLE) > q.lo AND CAST(m.net_revenue AS DOUBLE) < q.hi
), encoded AS (
  SELECT t.* EXCLUDE (segment, lead_source),
         CASE t.segment WHEN 'Emerging' THEN 0 WHEN 'SMB' THEN 1 WHEN 'Mid-Market' THEN 2
                        WHEN 'Enterprise' THEN 3 WHEN 'Key' THEN 3 END AS segment,
         lf.bucket AS lead_source
  FROM trimmed t
  LEFT JOIN lead_firsts lf ON lf.lead_source = t.lead_source
)
SELECT client_id,
       CAST(revenue AS DOUBLE) AS revenue, CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(prior_value AS DOUBLE) AS prior_value, segment,
       CASE WHEN isnan(annual_volume) THEN NULL ELSE annual_volume END AS annual_volume,
       CASE WHEN isnan(annual_fcl_volume) THEN NULL ELSE annual_fcl_volume END AS annual_fcl_volume,
       CASE WHEN isnan(annual_air_volume) THEN NULL ELSE annual_air_volume END AS annual_air_volume,
       CASE WHEN isnan(annual_lcl_volume) THEN NULL ELSE annual_lcl_volume END AS annual_lcl_volume,
       CASE WHEN isnan(reported_shipments) THEN NULL ELSE reported_shipments END AS reported_shipments,
       CASE WHEN isnan(reported_teu) THEN NULL ELSE reported_teu END AS reported_teu,
       CASE WHEN isnan(reported_indirect_teu) THEN NULL ELSE reported_indirect_teu END AS reported_indirect_teu,
       CASE WHEN isnan(prior_teu) THEN NULL ELSE prior_teu END AS prior_teu,
       CASE WHEN isnan(prior_indirect_teu) THEN NULL ELSE prior_indirect_teu END AS prior_indirect_teu,
       CASE WHEN isnan(prior_indirect_share) THEN NULL ELSE prior_indirect_share END AS prior_indirect_share,
       own_industry, vendor_industry, sector, territory, lead_source, partners,
       uses_ecommerce, partners IS NOT NULL AND NOT uses_ecommerce AS has_other_partners,
       CAST(coalesce(trade_role IN ('Exporter', 'Importer & Exporter'), false) AS INTEGER) AS is_exporter,
       CAST(coalesce(trade_role IN ('Importer', 'Importer & Exporter'), false) AS INTEGER) AS is_importer
FROM encoded
WHERE segment IS NOT NULL
  AND coalesce(revenue > 0, true) AND coalesce(cost > 0, true)
