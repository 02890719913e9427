-- Month and quarter starts of each anchored client's anchor, wall-clock as stored.
SELECT client_id, anchor_ts,
       CAST(date_trunc('month', anchor_ts) AS TIMESTAMP) AS anchor_month,
       CAST(date_trunc('quarter', anchor_ts) AS TIMESTAMP) AS anchor_quarter
FROM (
  SELECT client_id, min(accepted_ts) AS anchor_ts
  FROM shipments
  WHERE accepted_ts IS NOT NULL AND client_id IN (SELECT client_id FROM companies)
  GROUP BY client_id
) a
