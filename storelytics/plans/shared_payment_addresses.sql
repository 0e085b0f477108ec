-- Payment addresses bound to orders of two or more customer emails.
SELECT lower(e.customer_address) AS address, COUNT(DISTINCT o.customer_email) AS customers, COUNT(*) AS orders
FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
GROUP BY 1 HAVING COUNT(DISTINCT o.customer_email) >= 2
