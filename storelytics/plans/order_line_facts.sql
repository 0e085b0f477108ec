-- One wide row per order line.
WITH cats AS (
  SELECT pc.product_id, list(c.name ORDER BY pc.link_id) AS categories
  FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
  GROUP BY pc.product_id
)
SELECT l.item_id, l.order_id, l.product_id, l.quantity, p.name, p.price, p.price * l.quantity AS amount,
       o.status, o.created_at, o.customer_email, e.held, COALESCE(cats.categories, []::VARCHAR[]) AS categories
FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN escrows e ON e.escrow_id = o.escrow_id
LEFT JOIN cats ON cats.product_id = l.product_id
