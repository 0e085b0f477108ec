-- Products on no order line.
SELECT p.product_id, p.name, p.price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
