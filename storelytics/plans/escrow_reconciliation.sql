-- Orders and escrows breaking the lifecycle invariants, first problem only.
SELECT * FROM (
  SELECT o.order_id, COALESCE(o.escrow_id, e.escrow_id) AS escrow_id,
         CASE WHEN e.escrow_id IS NULL THEN 'no escrow'
              WHEN o.order_id IS NULL THEN 'no order'
              WHEN o.status IS NULL OR o.status NOT IN (0, 1, 2) THEN 'unknown status'
              WHEN e.held <> 0 AND e.held <> trunc(o.total) THEN 'held mismatch'
              WHEN o.status = 0 AND e.courier_address IS NOT NULL THEN 'courier before pickup'
              WHEN o.status IN (1, 2) AND e.courier_address IS NULL THEN 'courier missing'
              WHEN o.status = 1 AND e.held = 0 THEN 'in transit unpaid'
              WHEN o.status = 2 AND e.held > 0 THEN 'paid after delivery'
         END AS problem
  FROM store_orders o FULL OUTER JOIN escrows e ON e.escrow_id = o.escrow_id
) WHERE problem IS NOT NULL
