-- Vendor label replaced by its sector where listed; unlisted labels pass through.
SELECT a.account_id,
       coalesce(vs.sector, a.vendor_industry) AS vendor_sector,
       vs.vendor_industry IS NOT NULL AS mapped
FROM accounts a
LEFT JOIN vendor_sectors vs ON vs.vendor_industry = a.vendor_industry
