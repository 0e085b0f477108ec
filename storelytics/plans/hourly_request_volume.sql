-- Distinct requests per log, hour of the client timestamp, and kind.
SELECT 'order_requests' AS log, date_trunc('hour', ts) AS hour, 'order' AS kind, COUNT(DISTINCT request_id) AS requests FROM order_requests GROUP BY 2
UNION ALL SELECT 'order_events', date_trunc('hour', ts), kind, COUNT(DISTINCT request_id) FROM order_events GROUP BY 2, 3
UNION ALL SELECT 'account_requests', date_trunc('hour', ts), kind, COUNT(DISTINCT request_id) FROM account_requests GROUP BY 2, 3
UNION ALL SELECT 'access_log', date_trunc('hour', ts), endpoint, COUNT(DISTINCT request_id) FROM access_log GROUP BY 2, 3
