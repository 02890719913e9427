-- uses: median_impute
-- Imputed numeric columns centred on the median and divided by the interquartile range (or only centred).
WITH q AS (
  SELECT quantile_cont(segment, 0.5) AS m_segment, quantile_cont(segment, 0.25) AS a_segment, quantile_cont(segment, 0.75) AS b_segment,
         quantile_cont(annual_volume, 0.5) AS m_annual_volume, quantile_cont(annual_volume, 0.25) AS a_annual_volume, quantile_cont(annual_volume, 0.75) AS b_annual_volume,
         quantile_cont(annual_fcl_volume, 0.5) AS m_annual_fcl_volume, quantile_cont(annual_fcl_volume, 0.25) AS a_annual_fcl_volume, quantile_cont(annual_fcl_volume, 0.75) AS b_annual_fcl_volume,
         quantile_cont(annual_air_volume, 0.5) AS m_annual_air_volume, quantile_cont(annual_air_volume, 0.25) AS a_annual_air_volume, quantile_cont(annual_air_volume, 0.75) AS b_annual_air_volume,
         quantile_cont(annual_lcl_volume, 0.5) AS m_annual_lcl_volume, quantile_cont(annual_lcl_volume, 0.25) AS a_annual_lcl_volume, quantile_cont(annual_lcl_volume, 0.75) AS b_annual_lcl_volume,
         quantile_cont(reported_shipments, 0.5) AS m_reported_shipments, quantile_cont(reported_shipments, 0.25) AS a_reported_shipments, quantile_cont(reported_shipments, 0.75) AS b_reported_shipments,
         quantile_cont(reported_teu, 0.5) AS m_reported_teu, quantile_cont(reported_teu, 0.25) AS a_reported_teu, quantile_cont(reported_teu, 0.75) AS b_reported_teu,
         quantile_cont(reported_indirect_teu, 0.5) AS m_reported_indirect_teu, quantile_cont(reported_indirect_teu, 0.25) AS a_reported_indirect_teu, quantile_cont(reported_indirect_teu, 0.75) AS b_reported_indirect_teu,
         quantile_cont(prior_teu, 0.5) AS m_prior_teu, quantile_cont(prior_teu, 0.25) AS a_prior_teu, quantile_cont(prior_teu, 0.75) AS b_prior_teu,
         quantile_cont(prior_indirect_teu, 0.5) AS m_prior_indirect_teu, quantile_cont(prior_indirect_teu, 0.25) AS a_prior_indirect_teu, quantile_cont(prior_indirect_teu, 0.75) AS b_prior_indirect_teu,
         quantile_cont(prior_indirect_share, 0.5) AS m_prior_indirect_share, quantile_cont(prior_indirect_share, 0.25) AS a_prior_indirect_share, quantile_cont(prior_indirect_share, 0.75) AS b_prior_indirect_share
  FROM median_impute
)
SELECT client_id,
       CASE WHEN b_segment = a_segment THEN segment - m_segment ELSE (segment - m_segment) / (b_segment - a_segment) END AS segment,
       CASE WHEN b_annual_volume = a_annual_volume THEN annual_volume - m_annual_volume ELSE (annual_volume - m_annual_volume) / (b_annual_volume - a_annual_volume) END AS annual_volume,
       CASE WHEN b_annual_fcl_volume = a_annual_fcl_volume THEN annual_fcl_volume - m_annual_fcl_volume ELSE (annual_fcl_volume - m_annual_fcl_volume) / (b_annual_fcl_volume - a_annual_fcl_volume) END AS annual_fcl_volume,
       CASE WHEN b_annual_air_volume = a_annual_air_volume THEN annual_air_volume - m_annual_air_volume ELSE (annual_air_volume - m_annual_air_volume) / (b_annual_air_volume - a_annual_air_volume) END AS annual_air_volume,
       CASE WHEN b_annual_lcl_volume = a_annual_lcl_volume THEN annual_lcl_volume - m_annual_lcl_volume ELSE (annual_lcl_volume - m_annual_lcl_volume) / (b_annual_lcl_volume - a_annual_lcl_volume) END AS annual_lcl_volume,
       CASE WHEN b_reported_shipments = a_reported_shipments THEN reported_shipments - m_reported_shipments ELSE (reported_shipments - m_reported_shipments) / (b_reported_shipments - a_reported_shipments) END AS reported_shipments,
       CASE WHEN b_reported_teu = a_reported_teu THEN reported_teu - m_reported_teu ELSE (reported_teu - m_reported_teu) / (b_reported_teu - a_reported_teu) END AS reported_teu,
       CASE WHEN b_reported_indirect_teu = a_reported_indirect_teu THEN reported_indirect_teu - m_reported_indirect_teu ELSE (reported_indirect_teu - m_reported_indirect_teu) / (b_reported_indirect_teu - a_reported_indirect_teu) END AS reported_indirect_teu,
       CASE WHEN b_prior_teu = a_prior_teu THEN prior_teu - m_prior_teu ELSE (prior_teu - m_prior_teu) / (b_prior_teu - a_prior_teu) END AS prior_teu,
       CASE WHEN b_prior_indirect_teu = a_prior_indirect_teu THEN prior_indirect_teu - m_prior_indirect_teu ELSE (prior_indirect_teu - m_prior_indirect_teu) / (b_prior_indirect_teu - a_prior_indirect_teu) END AS prior_indirect_teu,
       CASE WHEN b_prior_indirect_share = a_prior_indirect_share THEN prior_indirect_share - m_prior_indirect_share ELSE (prior_indirect_share - m_prior_indirect_share) / (b_prior_indirect_share - a_prior_indirect_share) END AS prior_indirect_share
FROM median_impute CROSS JOIN q
