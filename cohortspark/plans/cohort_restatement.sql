-- Clients whose cohort row differs between what had arrived by 2020-10-01 and by 2021-01-01.
WITH dates AS (
  SELECT TIMESTAMP '2020-10-01 00:00:00' AS known_at UNION ALL SELECT TIMESTAMP '2021-01-01 00:00:00'
), arrived AS (
  SELECT DISTINCT d.known_at, s.shipment_id, s.client_id, s.is_live, s.accepted_ts
  FROM shipments s JOIN dates d ON s.loaded_ts < d.known_at
), anchors AS (
  SELECT known_at, client_id, min(accepted_ts) AS anchor_ts
  FROM arrived WHERE client_id IN (SELECT client_id FROM companies)
  GROUP BY known_at, client_id HAVING min(accepted_ts) >= TIMESTAMP '2017-01-01 00:00:00'
), cohort AS (
  SELECT a.known_at, a.client_id, a.anchor_ts, count(*) AS shipment_count,
         sum(CASE WHEN b.fully_billed THEN b.net_revenue_usd END) AS net_revenue,
         sum(CASE WHEN b.fully_billed THEN b.revenue_usd END) AS revenue,
         sum(CASE WHEN b.fully_billed THEN b.cost_usd END) AS cost
  FROM anchors a
  JOIN companies c ON c.client_id = a.client_id
  JOIN accounts ac ON ac.account_id = c.account_id
  JOIN arrived s ON s.known_at = a.known_at AND s.client_id = a.client_id AND s.is_live
   AND s.accepted_ts BETWEEN a.anchor_ts AND a.anchor_ts + INTERVAL 365 DAY
  JOIN balances b ON b.shipment_id = s.shipment_id AND b.posted_ts < a.known_at
  GROUP BY a.known_at, a.client_id, a.anchor_ts
), before AS (SELECT * FROM cohort WHERE known_at = TIMESTAMP '2020-10-01 00:00:00'
), after AS (SELECT * FROM cohort WHERE known_at = TIMESTAMP '2021-01-01 00:00:00')
SELECT coalesce(n.client_id, o.client_id) AS client_id,
       CASE WHEN o.client_id IS NULL THEN 'added' WHEN n.client_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.anchor_ts AS anchor_before, n.anchor_ts AS anchor_after,
       CAST(o.revenue AS DECIMAL(24, 2)) AS revenue_before, CAST(n.revenue AS DECIMAL(24, 2)) AS revenue_after
FROM before o FULL JOIN after n ON o.client_id = n.client_id
WHERE o.client_id IS NULL OR n.client_id IS NULL OR o.anchor_ts IS DISTINCT FROM n.anchor_ts
   OR o.shipment_count IS DISTINCT FROM n.shipment_count OR o.net_revenue IS DISTINCT FROM n.net_revenue
   OR o.revenue IS DISTINCT FROM n.revenue OR o.cost IS DISTINCT FROM n.cost
