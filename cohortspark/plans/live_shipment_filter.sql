-- Distinct shipments whose is_live flag is true.
SELECT DISTINCT shipment_id, client_id, status, accepted_ts
FROM shipments
WHERE is_live
