-- Customers with no order in the 90 days up to the latest order time.
WITH latest AS (SELECT MAX(created_at) AS t FROM store_orders),
k AS (
  SELECT lower(customer_email) AS k, MAX(created_at) AS last_order, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE created_at > (SELECT t FROM latest) - INTERVAL 90 DAY) AS recent
  FROM store_orders WHERE created_at <= (SELECT t FROM latest) GROUP BY 1
)
SELECT u.user_id, u.email, k.last_order, CAST(COALESCE(k.orders, 0) AS BIGINT) AS orders
FROM users u LEFT JOIN k ON k.k = lower(u.email)
WHERE u.role = 1 AND COALESCE(k.recent, 0) = 0
