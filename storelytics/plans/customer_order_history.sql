-- Every order with its items, stored total, status label and ISO time.
WITH cats AS (
  SELECT pc.product_id, list(c.name ORDER BY pc.link_id) AS categories
  FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
  GROUP BY pc.product_id
),
items AS (
  SELECT l.order_id,
         list({'categories': COALESCE(cats.categories, []::VARCHAR[]), 'name': p.name, 'price': p.price, 'quantity': l.quantity} ORDER BY l.item_id) AS products
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  LEFT JOIN cats ON cats.product_id = l.product_id
  GROUP BY l.order_id
)
SELECT o.order_id, o.customer_email, COALESCE(i.products, []) AS products, o.total AS price,
       CASE o.status WHEN 0 THEN 'CREATED' WHEN 1 THEN 'PENDING' WHEN 2 THEN 'COMPLETE' ELSE '' END AS status,
       strftime(o.created_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM store_orders o LEFT JOIN items i ON i.order_id = o.order_id
