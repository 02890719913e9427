-- Sector from the industry code's first two characters, else the translated vendor label, else the translated own label.
SELECT a.account_id,
       coalesce(sc.sector, coalesce(vs.sector, a.vendor_industry), coalesce(os.sector, a.own_industry)) AS sector
FROM accounts a
LEFT JOIN sector_codes sc ON sc.code = substring(a.industry_code, 1, 2)
LEFT JOIN vendor_sectors vs ON vs.vendor_industry = a.vendor_industry
LEFT JOIN own_sectors os ON os.own_industry = a.own_industry
