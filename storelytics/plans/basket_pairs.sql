-- The hundred product pairs held by the most orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank, product_a, product_b, orders
FROM p ORDER BY orders DESC, product_a, product_b LIMIT 100
