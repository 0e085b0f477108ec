-- Every category ranked by quantity on delivered orders, counting each link.
WITH sold AS (
  SELECT pc.category_id, SUM(l.quantity) AS sold
  FROM product_categories pc
  JOIN order_lines l ON l.product_id = pc.product_id
  JOIN store_orders o ON o.order_id = l.order_id AND o.status = 2
  GROUP BY pc.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(s.sold, 0) DESC, c.name COLLATE "binary" ASC, c.category_id ASC) AS INTEGER) AS rank,
       c.category_id, c.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
FROM categories c LEFT JOIN sold s ON s.category_id = c.category_id
