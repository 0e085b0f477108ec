-- Per product and order day: ordered, delivered and distinct orders.
SELECT l.product_id, CAST(o.created_at AS DATE) AS day,
       CAST(SUM(l.quantity) AS BIGINT) AS ordered,
       CAST(SUM(CASE WHEN o.status = 2 THEN l.quantity ELSE 0 END) AS BIGINT) AS delivered,
       COUNT(DISTINCT l.order_id) AS orders
FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
