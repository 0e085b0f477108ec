-- The ten products with the highest delivered revenue.
WITH r AS (
  SELECT p.product_id, p.name, SUM(p.price * l.quantity) AS revenue, CAST(SUM(l.quantity) AS BIGINT) AS quantity
  FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id AND o.status = 2
  JOIN products p ON p.product_id = l.product_id
  GROUP BY p.product_id, p.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, name, revenue, quantity
FROM r ORDER BY revenue DESC, product_id LIMIT 10
