-- Escrows, funded escrows and held money per owner address and order status.
SELECT e.owner_address, o.status, COUNT(*) AS escrows,
       COUNT(*) FILTER (WHERE e.held > 0) AS funded, CAST(SUM(e.held) AS BIGINT) AS held
FROM escrows e LEFT JOIN store_orders o ON o.escrow_id = e.escrow_id
GROUP BY 1, 2
