-- Anchored clients with as_of - 1095 days <= anchor < as_of - 365 days, as_of = 2021-01-01.
SELECT client_id, anchor_ts
FROM (
  SELECT client_id, min(accepted_ts) AS anchor_ts
  FROM shipments
  WHERE accepted_ts IS NOT NULL AND client_id IN (SELECT client_id FROM companies)
  GROUP BY client_id
) a
WHERE anchor_ts >= TIMESTAMP '2021-01-01 00:00:00' - INTERVAL 1095 DAY
  AND anchor_ts < TIMESTAMP '2021-01-01 00:00:00' - INTERVAL 365 DAY
