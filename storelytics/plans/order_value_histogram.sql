-- Orders and value per fixed value band and status.
SELECT CASE WHEN total < 0 THEN '<0' WHEN total = 0 THEN '0' WHEN total < 1 THEN '(0,1)'
            WHEN total < 10 THEN '[1,10)' WHEN total < 100 THEN '[10,100)'
            WHEN total < 1000 THEN '[100,1000)' ELSE '[1000,+)' END AS band,
       status, COUNT(*) AS orders, SUM(total) AS value
FROM store_orders GROUP BY 1, 2
