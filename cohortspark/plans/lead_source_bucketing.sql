-- Lead-source bucket with the smallest bucket_order; unlisted sources give NULL.
WITH firsts AS (
  SELECT lead_source, bucket
  FROM (SELECT *, row_number() OVER (PARTITION BY lead_source ORDER BY bucket_order, bucket) AS rn
        FROM lead_buckets) b
  WHERE rn = 1
)
SELECT a.account_id, f.bucket AS lead_bucket
FROM accounts a
LEFT JOIN firsts f ON f.lead_source = a.lead_source
