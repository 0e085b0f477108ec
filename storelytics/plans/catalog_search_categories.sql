-- The distinct category names of the products a search with empty terms matches.
SELECT DISTINCT c.name
FROM products p JOIN product_categories pc ON pc.product_id = p.product_id
JOIN categories c ON c.category_id = pc.category_id
