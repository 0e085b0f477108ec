-- Orders and value per creation day and status.
SELECT CAST(created_at AS DATE) AS day, status, COUNT(*) AS orders, SUM(total) AS value
FROM store_orders GROUP BY 1, 2
