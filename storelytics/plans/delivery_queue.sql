-- Orders in status 0 with the customer's email.
SELECT order_id, customer_email AS email FROM store_orders WHERE status = 0 ORDER BY order_id
