-- Per ordering customer: counts, values, first and last order, account present.
SELECT o.customer_email, COUNT(*) AS orders, COUNT(*) FILTER (WHERE o.status = 2) AS delivered,
       SUM(o.total) AS ordered_value, COALESCE(SUM(o.total) FILTER (WHERE o.status = 2), 0.0) AS delivered_value,
       MIN(o.created_at) AS first_order, MAX(o.created_at) AS last_order,
       lower(o.customer_email) IN (SELECT lower(email) FROM users) AS registered
FROM store_orders o GROUP BY o.customer_email
