-- Live shipments of cohort clients accepted in the closed window [anchor, anchor + 365 days].
WITH anchors AS (
  SELECT client_id, min(accepted_ts) AS anchor_ts
  FROM shipments
  WHERE accepted_ts IS NOT NULL AND client_id IN (SELECT client_id FROM companies)
  GROUP BY client_id
  HAVING min(accepted_ts) >= TIMESTAMP '2017-01-01 00:00:00'
)
SELECT DISTINCT s.client_id, s.shipment_id, a.anchor_ts, s.accepted_ts,
       CAST(floor(epoch(s.accepted_ts - a.anchor_ts) / 86400) AS INTEGER) AS days_from_anchor
FROM shipments s
JOIN anchors a
  ON s.client_id = a.client_id
 AND s.is_live
 AND s.accepted_ts BETWEEN a.anchor_ts AND a.anchor_ts + INTERVAL 365 DAY
