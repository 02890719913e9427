-- Trade role harmonised, then importer and exporter indicators.
WITH h AS (
  SELECT account_id,
         CASE WHEN trade_role = 'Importer and Exporter' THEN 'Importer & Exporter'
              WHEN trade_role = 'G' THEN NULL
              ELSE trade_role END AS trade_role
  FROM accounts
)
SELECT account_id, trade_role,
       CAST(coalesce(trade_role IN ('Importer', 'Importer & Exporter'), false) AS INTEGER) AS is_importer,
       CAST(coalesce(trade_role IN ('Exporter', 'Importer & Exporter'), false) AS INTEGER) AS is_exporter
FROM h
