-- uses: clean_modelling_table
-- Numeric modelling columns with NULL replaced by the exact interpolated median of the column.
WITH m AS (
  SELECT quantile_cont(CAST(prior_value AS DOUBLE), 0.5) AS prior_value,
         quantile_cont(CAST(segment AS DOUBLE), 0.5) AS segment,
         quantile_cont(CAST(annual_volume AS DOUBLE), 0.5) AS annual_volume,
         quantile_cont(CAST(annual_fcl_volume AS DOUBLE), 0.5) AS annual_fcl_volume,
         quantile_cont(CAST(annual_air_volume AS DOUBLE), 0.5) AS annual_air_volume,
         quantile_cont(CAST(annual_lcl_volume AS DOUBLE), 0.5) AS annual_lcl_volume,
         quantile_cont(CAST(reported_shipments AS DOUBLE), 0.5) AS reported_shipments,
         quantile_cont(CAST(reported_teu AS DOUBLE), 0.5) AS reported_teu,
         quantile_cont(CAST(reported_indirect_teu AS DOUBLE), 0.5) AS reported_indirect_teu,
         quantile_cont(CAST(prior_teu AS DOUBLE), 0.5) AS prior_teu,
         quantile_cont(CAST(prior_indirect_teu AS DOUBLE), 0.5) AS prior_indirect_teu,
         quantile_cont(CAST(prior_indirect_share AS DOUBLE), 0.5) AS prior_indirect_share
  FROM clean_modelling_table
)
SELECT c.client_id,
       coalesce(CAST(c.prior_value AS DOUBLE), m.prior_value) AS prior_value,
       coalesce(CAST(c.segment AS DOUBLE), m.segment) AS segment,
       coalesce(CAST(c.annual_volume AS DOUBLE), m.annual_volume) AS annual_volume,
       coalesce(CAST(c.annual_fcl_volume AS DOUBLE), m.annual_fcl_volume) AS annual_fcl_volume,
       coalesce(CAST(c.annual_air_volume AS DOUBLE), m.annual_air_volume) AS annual_air_volume,
       coalesce(CAST(c.annual_lcl_volume AS DOUBLE), m.annual_lcl_volume) AS annual_lcl_volume,
       coalesce(CAST(c.reported_shipments AS DOUBLE), m.reported_shipments) AS reported_shipments,
       coalesce(CAST(c.reported_teu AS DOUBLE), m.reported_teu) AS reported_teu,
       coalesce(CAST(c.reported_indirect_teu AS DOUBLE), m.reported_indirect_teu) AS reported_indirect_teu,
       coalesce(CAST(c.prior_teu AS DOUBLE), m.prior_teu) AS prior_teu,
       coalesce(CAST(c.prior_indirect_teu AS DOUBLE), m.prior_indirect_teu) AS prior_indirect_teu,
       coalesce(CAST(c.prior_indirect_share AS DOUBLE), m.prior_indirect_share) AS prior_indirect_share
FROM clean_modelling_table c CROSS JOIN m
