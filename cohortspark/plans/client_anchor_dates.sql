-- Each known client's earliest non-null shipment acceptance, and whether it is on or after the cohort start.
SELECT s.client_id,
       min(s.accepted_ts) AS anchor_ts,
       min(s.accepted_ts) >= TIMESTAMP '2017-01-01 00:00:00' AS in_cohort
FROM shipments s
WHERE s.accepted_ts IS NOT NULL
  AND s.client_id IN (SELECT client_id FROM companies)
GROUP BY s.client_id
