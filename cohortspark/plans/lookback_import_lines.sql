-- Confirmed matched import lines arriving in [anchor - 365 days, anchor] of each cohort client with an account.
WITH anchors AS (
  SELECT client_id, min(accepted_ts) AS anchor_ts
  FROM shipments
  WHERE accepted_ts IS NOT NULL AND client_id IN (SELECT client_id FROM companies)
  GROUP BY client_id
  HAVING min(accepted_ts) >= TIMESTAMP '2017-01-01 00:00:00'
), clients AS (
  SELECT a.client_id, c.account_id, a.anchor_ts
  FROM anchors a JOIN companies c ON c.client_id = a.client_id
  WHERE c.account_id IS NOT NULL
), bridge AS (
  SELECT DISTINCT account_id, bill_id FROM matches WHERE is_confirmed
), lines AS (
  SELECT DISTINCT bill_id, line_no, bill_number, teu, estimated_value_usd, arrival_ts FROM import_bills
)
SELECT DISTINCT c.client_id, c.account_id, l.bill_id, l.line_no, l.bill_number, l.teu,
       l.estimated_value_usd, l.arrival_ts
FROM clients c
JOIN bridge m ON m.account_id = c.account_id
JOIN lines l
  ON l.bill_id = m.bill_id
 AND l.arrival_ts BETWEEN c.anchor_ts - INTERVAL 365 DAY AND c.anchor_ts
