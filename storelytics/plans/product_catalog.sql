SELECT p.product_id, p.name, p.price,
       coalesce(list(c.name ORDER BY l.link_id) FILTER (WHERE c.category_id IS NOT NULL), []) AS categories
FROM products p
LEFT JOIN product_categories l USING (product_id)
LEFT JOIN categories c USING (category_id)
GROUP BY p.product_id, p.name, p.price
