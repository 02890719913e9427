-- Total, distinct and repeated rows of the raw shipment, import-line and match feeds.
SELECT 'shipments' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments) s) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments) s) AS repeated_rows
FROM shipments
UNION ALL
SELECT 'import_bills', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM import_bills) s),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM import_bills) s)
FROM import_bills
UNION ALL
SELECT 'matches', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM matches) s),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM matches) s)
FROM matches
