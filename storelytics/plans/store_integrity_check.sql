-- Every snapshot row breaking a key, null, reference or value rule.
WITH dup_c AS (SELECT category_id FROM categories GROUP BY 1 HAVING COUNT(*) > 1),
dup_p AS (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1),
dup_pc AS (SELECT link_id FROM product_categories GROUP BY 1 HAVING COUNT(*) > 1),
dup_o AS (SELECT order_id FROM store_orders GROUP BY 1 HAVING COUNT(*) > 1),
dup_l AS (SELECT item_id FROM order_lines GROUP BY 1 HAVING COUNT(*) > 1),
dup_e AS (SELECT escrow_id FROM escrows GROUP BY 1 HAVING COUNT(*) > 1),
dup_u AS (SELECT user_id FROM users GROUP BY 1 HAVING COUNT(*) > 1)
SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'duplicate key' AS rule FROM categories WHERE category_id IN (SELECT * FROM dup_c)
UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), 'null field' FROM categories WHERE category_id IS NULL OR name IS NULL
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'duplicate key' FROM products WHERE product_id IN (SELECT * FROM dup_p)
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'null field' FROM products WHERE product_id IS NULL OR name IS NULL OR price IS NULL
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'bad price' FROM products WHERE price <= 0 OR NOT isfinite(price)
UNION ALL SELECT 'product_categories', CAST(link_id AS VARCHAR), 'duplicate key' FROM product_categories WHERE link_id IN (SELECT * FROM dup_pc)
UNION ALL SELECT 'product_categories', CAST(link_id AS VARCHAR), 'null field' FROM product_categories WHERE link_id IS NULL OR product_id IS NULL OR category_id IS NULL
UNION ALL SELECT 'product_categories', CAST(link_id AS VARCHAR), 'missing product' FROM product_categories x WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL SELECT 'product_categories', CAST(link_id AS VARCHAR), 'missing category' FROM product_categories x WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = x.category_id)
UNION ALL SELECT 'store_orders', CAST(order_id AS VARCHAR), 'duplicate key' FROM store_orders WHERE order_id IN (SELECT * FROM dup_o)
UNION ALL SELECT 'store_orders', CAST(order_id AS VARCHAR), 'null field' FROM store_orders WHERE order_id IS NULL OR total IS NULL OR status IS NULL OR created_at IS NULL OR customer_email IS NULL OR escrow_id IS NULL
UNION ALL SELECT 'store_orders', CAST(order_id AS VARCHAR), 'bad status' FROM store_orders WHERE status NOT IN (0, 1, 2)
UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'duplicate key' FROM order_lines WHERE item_id IN (SELECT * FROM dup_l)
UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'null field' FROM order_lines WHERE item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'missing order' FROM order_lines x WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = x.order_id)
UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'missing product' FROM order_lines x WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'bad quantity' FROM order_lines WHERE quantity < 1
UNION ALL SELECT 'escrows', escrow_id, 'duplicate key' FROM escrows WHERE escrow_id IN (SELECT * FROM dup_e)
UNION ALL SELECT 'escrows', escrow_id, 'null field' FROM escrows WHERE escrow_id IS NULL OR owner_address IS NULL OR customer_address IS NULL OR held IS NULL
UNION ALL SELECT 'escrows', escrow_id, 'bad address' FROM escrows WHERE NOT regexp_full_match(owner_address, '0x[0-9a-f]{40}') OR NOT regexp_full_match(customer_address, '0x[0-9a-f]{40}') OR NOT regexp_full_match(courier_address, '0x[0-9a-f]{40}')
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'duplicate key' FROM users WHERE user_id IN (SELECT * FROM dup_u)
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'null field' FROM users WHERE user_id IS NULL OR email IS NULL OR credential IS NULL OR forename IS NULL OR surname IS NULL OR role IS NULL
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'bad role' FROM users WHERE role NOT IN (0, 1, 2)
