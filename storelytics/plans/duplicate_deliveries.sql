-- Request ids on more than one row per log, and whether the copies agree.
SELECT 'order_requests' AS log, request_id, COUNT(*) AS copies, COUNT(DISTINCT (ts, customer_email, body)) = 1 AS identical
FROM order_requests GROUP BY request_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_events', request_id, COUNT(*), COUNT(DISTINCT (ts, kind, order_ref, address, balance, has_keys, has_passphrase, credentials_ok)) = 1
FROM order_events GROUP BY request_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'account_requests', request_id, COUNT(*), COUNT(DISTINCT (ts, kind, email, password, forename, surname)) = 1
FROM account_requests GROUP BY request_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'access_log', request_id, COUNT(*), COUNT(DISTINCT (ts, endpoint, identity, roles)) = 1
FROM access_log GROUP BY request_id HAVING COUNT(*) > 1
