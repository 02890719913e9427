-- uses: first_year_billing_totals
-- Per field and label that its lookup does not list: accounts and their clients' first-year revenue.
SELECT l.field, l.label, count(*) AS accounts, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(24, 2)) AS revenue
FROM (
  SELECT account_id, 'industry_code' AS field, substring(industry_code, 1, 2) AS label
  FROM accounts WHERE substring(industry_code, 1, 2) NOT IN (SELECT code FROM sector_codes)
  UNION ALL
  SELECT account_id, 'vendor_industry', vendor_industry
  FROM accounts WHERE vendor_industry NOT IN (SELECT vendor_industry FROM vendor_sectors)
  UNION ALL
  SELECT account_id, 'own_industry', own_industry
  FROM accounts WHERE own_industry NOT IN (SELECT own_industry FROM own_sectors)
  UNION ALL
  SELECT account_id, 'territory', territory
  FROM accounts WHERE territory NOT IN (SELECT territory FROM territory_buckets)
  UNION ALL
  SELECT account_id, 'lead_source', lead_source
  FROM accounts WHERE lead_source NOT IN (SELECT lead_source FROM lead_buckets)
) l
LEFT JOIN (
  SELECT c.account_id, sum(b.revenue) AS revenue
  FROM first_year_billing_totals b JOIN companies c ON c.client_id = b.client_id
  GROUP BY c.account_id
) r ON r.account_id = l.account_id
GROUP BY l.field, l.label
