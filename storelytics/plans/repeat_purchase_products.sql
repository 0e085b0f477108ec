-- Per product: distinct buyers and buyers in two or more orders.
WITH b AS (
  SELECT l.product_id, o.customer_email, COUNT(DISTINCT l.order_id) AS n
  FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
  GROUP BY 1, 2
)
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
FROM b GROUP BY product_id
