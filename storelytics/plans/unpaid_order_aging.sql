-- Unfunded created orders by age at the latest order time.
WITH latest AS (SELECT MAX(created_at) AS t FROM store_orders),
aged AS (
  SELECT o.total,
         floor(CAST(epoch_us((SELECT t FROM latest)) - epoch_us(o.created_at) AS DOUBLE) / 86400000000) AS age
  FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
  WHERE o.status = 0 AND e.held = 0
),
b AS (
  SELECT CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket,
         total FROM aged
)
SELECT k.bucket, COUNT(b.total) AS orders, COALESCE(SUM(b.total), 0.0) AS value
FROM (VALUES ('0-1'), ('2-7'), ('8-30'), ('31+')) k(bucket) LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
