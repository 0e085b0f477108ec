-- Mean and longest gap in days between consecutive orders of repeat customers.
WITH g AS (
  SELECT customer_email,
         (epoch_us(created_at) - epoch_us(LAG(created_at) OVER (PARTITION BY customer_email ORDER BY created_at, order_id))) / 86400000000.0 AS gap
  FROM store_orders
)
SELECT customer_email, COUNT(*) AS orders, AVG(gap) AS mean_gap_days, MAX(gap) AS max_gap_days
FROM g GROUP BY customer_email HAVING COUNT(*) >= 2
