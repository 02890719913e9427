-- Lookup keys held on more than one row.
SELECT 'sector_codes' AS lookup_name, code AS lookup_key, count(*) AS occurrences FROM sector_codes GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'vendor_sectors', vendor_industry, count(*) FROM vendor_sectors GROUP BY vendor_industry HAVING count(*) > 1
UNION ALL
SELECT 'own_sectors', own_industry, count(*) FROM own_sectors GROUP BY own_industry HAVING count(*) > 1
UNION ALL
SELECT 'carrier_prefixes', prefix, count(*) FROM carrier_prefixes GROUP BY prefix HAVING count(*) > 1
UNION ALL
SELECT 'territory_buckets', territory, count(*) FROM territory_buckets GROUP BY territory HAVING count(*) > 1
UNION ALL
SELECT 'lead_buckets', lead_source, count(*) FROM lead_buckets GROUP BY lead_source HAVING count(*) > 1
