-- Count and price spread of each category's distinct linked products.
SELECT c.category_id, c.name, COUNT(*) AS products, MIN(p.price) AS min_price,
       MAX(p.price) AS max_price, AVG(p.price) AS avg_price
FROM categories c
JOIN (SELECT DISTINCT category_id, product_id FROM product_categories) pc ON pc.category_id = c.category_id
JOIN products p ON p.product_id = pc.product_id
GROUP BY c.category_id, c.name
