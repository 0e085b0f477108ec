-- Delivered revenue per link and distinct delivered orders per category.
WITH dl AS (
  SELECT l.order_id, l.product_id, l.quantity, p.price
  FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id AND o.status = 2
  JOIN products p ON p.product_id = l.product_id
),
rev AS (
  SELECT pc.category_id, SUM(dl.price * dl.quantity) AS revenue, COUNT(DISTINCT dl.order_id) AS orders
  FROM product_categories pc JOIN dl ON dl.product_id = pc.product_id
  GROUP BY pc.category_id
)
SELECT c.category_id, c.name, COALESCE(r.revenue, 0.0) AS revenue, CAST(COALESCE(r.orders, 0) AS BIGINT) AS orders
FROM categories c LEFT JOIN rev r ON r.category_id = c.category_id
