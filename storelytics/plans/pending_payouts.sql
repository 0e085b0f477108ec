-- Release amounts of picked-up, funded orders.
SELECT o.order_id, e.owner_address, e.courier_address, e.held,
       CAST(floor(e.held * 80 / 100) AS BIGINT) AS owner_amount,
       CAST(floor(e.held * 20 / 100) AS BIGINT) AS courier_amount,
       CAST(e.held - floor(e.held * 80 / 100) - floor(e.held * 20 / 100) AS BIGINT) AS remainder
FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
WHERE o.status = 1 AND e.held > 0
