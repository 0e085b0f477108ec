-- Access requests judged against the endpoint role policy.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM access_log ORDER BY request_id),
p(endpoint, need) AS (VALUES
  ('/update', 'owner'), ('/product_statistics', 'owner'), ('/category_statistics', 'owner'),
  ('/search', 'customer'), ('/order', 'customer'), ('/status', 'customer'), ('/delivered', 'customer'), ('/pay', 'customer'),
  ('/orders_to_deliver', 'courier'), ('/pick_up_order', 'courier'), ('/delete', 'token'),
  ('/database', 'none'), ('/database1', 'none'), ('/index', 'none'), ('/register_customer', 'none'),
  ('/register_courier', 'none'), ('/login', 'none'))
SELECT r.request_id, r.endpoint, r.identity,
       CASE WHEN p.need IS NULL THEN 'Unknown endpoint.'
            WHEN p.need = 'none' THEN NULL
            WHEN r.roles IS NULL THEN 'Missing Authorization Header'
            WHEN p.need = 'token' THEN NULL
            WHEN len(r.roles) = 0 OR r.roles[1] IS NULL OR r.roles[1] <> p.need THEN 'Missing Authorization Header' END AS error
FROM r LEFT JOIN p ON p.endpoint = r.endpoint
