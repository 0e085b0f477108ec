-- Orders too small to fund, or delivered and paid again.
SELECT o.order_id, o.customer_email, o.total, o.status, e.held,
       CASE WHEN o.status = 0 AND trunc(o.total) = 0 THEN 'under one unit' ELSE 'paid after delivery' END AS reason
FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
WHERE (o.status = 0 AND trunc(o.total) = 0) OR (o.status = 2 AND e.held > 0)
