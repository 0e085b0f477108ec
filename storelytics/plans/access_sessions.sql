-- Sessions of one hour from their first request, found one after another per identity.
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) * FROM access_log WHERE identity IS NOT NULL ORDER BY request_id),
p(endpoint, need) AS (VALUES
  ('/update', 'owner'), ('/product_statistics', 'owner'), ('/category_statistics', 'owner'),
  ('/search', 'customer'), ('/order', 'customer'), ('/status', 'customer'), ('/delivered', 'customer'), ('/pay', 'customer'),
  ('/orders_to_deliver', 'courier'), ('/pick_up_order', 'courier'), ('/delete', 'token'),
  ('/database', 'none'), ('/database1', 'none'), ('/index', 'none'), ('/register_customer', 'none'),
  ('/register_courier', 'none'), ('/login', 'none')),
judged AS (
  SELECT r.identity, r.ts, r.endpoint,
         coalesce(p.need = 'none' OR (r.roles IS NOT NULL AND (p.need = 'token' OR coalesce(r.roles[1] = p.need, false))), false) AS allowed
  FROM r LEFT JOIN p ON p.endpoint = r.endpoint),
s(identity, session_start) AS (
  SELECT identity, min(ts) FROM judged GROUP BY identity
  UNION ALL
  SELECT s.identity, min(j.ts) FROM s JOIN judged j ON j.identity = s.identity AND j.ts >= s.session_start + INTERVAL 1 HOUR
  GROUP BY s.identity, s.session_start)
SELECT s.identity, s.session_start, max(j.ts) AS session_end, count(*) AS requests,
       count(*) FILTER (NOT allowed) AS denied,
       bool_or(allowed AND endpoint = '/search') AS searched,
       bool_or(allowed AND endpoint = '/order') AS ordered,
       bool_or(allowed AND endpoint = '/pay') AS paid
FROM s JOIN judged j ON j.identity = s.identity AND j.ts >= s.session_start AND j.ts < s.session_start + INTERVAL 1 HOUR
GROUP BY s.identity, s.session_start
