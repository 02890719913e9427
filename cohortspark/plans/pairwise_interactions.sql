-- uses: robust_scale
-- Long form: every scaled feature and the product of every distinct pair.
SELECT client_id, 'segment' AS feature, segment AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume' AS feature, annual_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume' AS feature, annual_fcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume' AS feature, annual_air_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume' AS feature, annual_lcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments' AS feature, reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_teu' AS feature, reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_indirect_teu' AS feature, reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_teu' AS feature, prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_indirect_teu' AS feature, prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_indirect_share' AS feature, prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment annual_volume' AS feature, segment * annual_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment annual_fcl_volume' AS feature, segment * annual_fcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment annual_air_volume' AS feature, segment * annual_air_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment annual_lcl_volume' AS feature, segment * annual_lcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment reported_shipments' AS feature, segment * reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment reported_teu' AS feature, segment * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment reported_indirect_teu' AS feature, segment * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment prior_teu' AS feature, segment * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment prior_indirect_teu' AS feature, segment * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'segment prior_indirect_share' AS feature, segment * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume annual_fcl_volume' AS feature, annual_volume * annual_fcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume annual_air_volume' AS feature, annual_volume * annual_air_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume annual_lcl_volume' AS feature, annual_volume * annual_lcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume reported_shipments' AS feature, annual_volume * reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume reported_teu' AS feature, annual_volume * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume reported_indirect_teu' AS feature, annual_volume * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume prior_teu' AS feature, annual_volume * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume prior_indirect_teu' AS feature, annual_volume * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_volume prior_indirect_share' AS feature, annual_volume * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume annual_air_volume' AS feature, annual_fcl_volume * annual_air_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume annual_lcl_volume' AS feature, annual_fcl_volume * annual_lcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume reported_shipments' AS feature, annual_fcl_volume * reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume reported_teu' AS feature, annual_fcl_volume * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume reported_indirect_teu' AS feature, annual_fcl_volume * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume prior_teu' AS feature, annual_fcl_volume * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume prior_indirect_teu' AS feature, annual_fcl_volume * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_fcl_volume prior_indirect_share' AS feature, annual_fcl_volume * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume annual_lcl_volume' AS feature, annual_air_volume * annual_lcl_volume AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume reported_shipments' AS feature, annual_air_volume * reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume reported_teu' AS feature, annual_air_volume * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume reported_indirect_teu' AS feature, annual_air_volume * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume prior_teu' AS feature, annual_air_volume * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume prior_indirect_teu' AS feature, annual_air_volume * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_air_volume prior_indirect_share' AS feature, annual_air_volume * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume reported_shipments' AS feature, annual_lcl_volume * reported_shipments AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume reported_teu' AS feature, annual_lcl_volume * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume reported_indirect_teu' AS feature, annual_lcl_volume * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume prior_teu' AS feature, annual_lcl_volume * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume prior_indirect_teu' AS feature, annual_lcl_volume * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'annual_lcl_volume prior_indirect_share' AS feature, annual_lcl_volume * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments reported_teu' AS feature, reported_shipments * reported_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments reported_indirect_teu' AS feature, reported_shipments * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments prior_teu' AS feature, reported_shipments * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments prior_indirect_teu' AS feature, reported_shipments * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_shipments prior_indirect_share' AS feature, reported_shipments * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_teu reported_indirect_teu' AS feature, reported_teu * reported_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_teu prior_teu' AS feature, reported_teu * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_teu prior_indirect_teu' AS feature, reported_teu * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_teu prior_indirect_share' AS feature, reported_teu * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_indirect_teu prior_teu' AS feature, reported_indirect_teu * prior_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_indirect_teu prior_indirect_teu' AS feature, reported_indirect_teu * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'reported_indirect_teu prior_indirect_share' AS feature, reported_indirect_teu * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_teu prior_indirect_teu' AS feature, prior_teu * prior_indirect_teu AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_teu prior_indirect_share' AS feature, prior_teu * prior_indirect_share AS value FROM robust_scale
UNION ALL
SELECT client_id, 'prior_indirect_teu prior_indirect_share' AS feature, prior_indirect_teu * prior_indirect_share AS value FROM robust_scale
