-- Per product name: quantity on delivered orders (status 2) and on all others.
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 2 THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 2 THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN store_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.name
