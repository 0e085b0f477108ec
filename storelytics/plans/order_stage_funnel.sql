-- Orders and value per lifecycle stage.
SELECT CASE WHEN e.escrow_id IS NULL THEN 'no escrow'
            WHEN o.status = 0 AND e.held > 0 THEN 'paid'
            WHEN o.status = 0 THEN 'created'
            WHEN o.status = 1 THEN 'in transit'
            WHEN o.status = 2 AND e.held > 0 THEN 'delivered, paid again'
            WHEN o.status = 2 THEN 'delivered'
            ELSE 'unknown' END AS stage,
       COUNT(*) AS orders, SUM(o.total) AS value
FROM store_orders o LEFT JOIN escrows e ON e.escrow_id = o.escrow_id
GROUP BY 1
