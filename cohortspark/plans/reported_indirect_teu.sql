-- Reported TEU not carried in shipper-owned containers; a missing direct figure counts as 0.
SELECT account_id, reported_teu - coalesce(reported_direct_teu, 0) AS reported_indirect_teu
FROM accounts
