-- Per account: look-back line count, TEU, forwarder (non-carrier prefix) TEU and share, declared value.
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
), window_lines AS (
  SELECT DISTINCT c.client_id, c.account_id, l.bill_id, l.line_no, l.bill_number, l.teu, l.estimated_value_usd
  FROM clients c
  JOIN bridge m ON m.account_id = c.account_id
  JOIN lines l
    ON l.bill_id = m.bill_id
   AND l.arrival_ts BETWEEN c.anchor_ts - INTERVAL 365 DAY AND c.anchor_ts
), totals AS (
  SELECT account_id,
         count(*) AS line_count,
         sum(coalesce(teu, 0)) AS total_teu,
         sum(CASE WHEN bill_number IS NOT NULL
                   AND substring(bill_number, 1, 4) NOT IN (SELECT prefix FROM carrier_prefixes)
                  THEN coalesce(teu, 0) ELSE 0 END) AS indirect_teu,
         sum(coalesce(estimated_value_usd, 0)) AS total_value
  FROM window_lines
  GROUP BY account_id
)
SELECT account_id, line_count, CAST(total_teu AS DOUBLE) AS total_teu, CAST(indirect_teu AS DOUBLE) AS indirect_teu,
       coalesce(CAST(indirect_teu AS DOUBLE) / nullif(total_teu, 0), 0) AS indirect_share,
       CAST(total_value AS DECIMAL(26, 2)) AS total_value
FROM totals
