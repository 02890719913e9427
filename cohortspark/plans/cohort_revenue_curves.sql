-- uses: first_year_shipments, first_year_cohort
-- Per anchor quarter and 30-day month that is over for all its clients: active clients and revenue.
SELECT m.anchor_quarter, m.month_no, m.clients, count(DISTINCT l.client_id) AS active_clients,
       CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(coalesce(sum(l.revenue), 0)) OVER (PARTITION BY m.anchor_quarter ORDER BY m.month_no) AS DECIMAL(24, 2)) AS cumulative_revenue
FROM (
  SELECT q.anchor_quarter, q.clients, CAST(n.month_no AS INTEGER) AS month_no
  FROM (SELECT anchor_quarter, count(*) AS clients FROM first_year_cohort GROUP BY anchor_quarter) q
  CROSS JOIN range(13) AS n(month_no)
) m
LEFT JOIN (
  SELECT c.anchor_quarter, c.client_id, CAST(floor(s.days_from_anchor / 30) AS INTEGER) AS month_no,
         CASE WHEN b.fully_billed THEN b.revenue_usd END AS revenue
  FROM first_year_cohort c
  JOIN first_year_shipments s ON s.client_id = c.client_id
  JOIN balances b ON b.shipment_id = s.shipment_id
) l ON l.anchor_quarter = m.anchor_quarter AND l.month_no = m.month_no
WHERE m.anchor_quarter + INTERVAL 3 MONTH + to_days(CAST(least(30 * (m.month_no + 1), 365) AS INTEGER)) <= TIMESTAMP '2021-01-01 00:00:00'
GROUP BY m.anchor_quarter, m.month_no, m.clients
