-- Territory bucket with the smallest bucket_order; unlisted territories give NULL.
WITH firsts AS (
  SELECT territory, bucket
  FROM (SELECT *, row_number() OVER (PARTITION BY territory ORDER BY bucket_order, bucket) AS rn
        FROM territory_buckets) b
  WHERE rn = 1
)
SELECT a.account_id, f.bucket AS territory_bucket
FROM accounts a
LEFT JOIN firsts f ON f.territory = a.territory
