-- Every linked product with all its category names in link order.
SELECT p.product_id, p.name, p.price, list(c.name ORDER BY pc.link_id) AS categories
FROM products p JOIN product_categories pc ON pc.product_id = p.product_id
JOIN categories c ON c.category_id = pc.category_id
GROUP BY p.product_id, p.name, p.price
