-- Verdict messages per log and day: the union of the order intake, lifecycle,
-- access and account verdicts, counted by distinct request id.
SELECT log, CAST(ts AS DATE) AS day, error, COUNT(DISTINCT request_id) AS requests FROM (
SELECT 'order_requests' AS log, v.request_id, t.ts, v.error FROM (
-- Order requests judged item by item, then the address; accepted totals are
-- left-to-right sums of price x quantity in item order.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
b AS (
  SELECT request_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
  FROM r
),
q AS (
  SELECT request_id, j,
         CASE WHEN json_type(json_extract(j, '$.requests')) = 'ARRAY' THEN json_extract(j, '$.requests') END AS reqs,
         json_extract_string(j, '$.address') AS address
  FROM b
),
items AS (
  SELECT q.request_id, i.pos, json_extract(q.reqs, '$[' || i.pos || ']') AS item
  FROM q, LATERAL (SELECT unnest(range(CAST(json_array_length(q.reqs) AS BIGINT))) AS pos) i
  WHERE q.reqs IS NOT NULL
),
checked AS (
  SELECT it.request_id, it.pos, p.price,
         TRY_CAST(json_extract(it.item, '$.quantity') AS BIGINT) AS qty,
         CASE WHEN json_type(it.item) <> 'OBJECT' OR json_extract(it.item, '$.id') IS NULL
                THEN 'Product id is missing for request number ' || it.pos || '.'
              WHEN json_extract(it.item, '$.quantity') IS NULL
                THEN 'Product quantity is missing for request number ' || it.pos || '.'
              WHEN json_type(json_extract(it.item, '$.id')) NOT IN ('BIGINT', 'UBIGINT')
                   OR TRY_CAST(json_extract(it.item, '$.id') AS HUGEINT) <= 0
                THEN 'Invalid product id for request number ' || it.pos || '.'
              WHEN json_type(json_extract(it.item, '$.quantity')) NOT IN ('BIGINT', 'UBIGINT')
                   OR COALESCE(TRY_CAST(json_extract(it.item, '$.quantity') AS BIGINT) <= 0, TRUE)
                THEN 'Invalid product quantity for request number ' || it.pos || '.'
              WHEN p.product_id IS NULL
                THEN 'Invalid product for request number ' || it.pos || '.'
         END AS item_error
  FROM items it
  LEFT JOIN products p ON p.product_id = TRY_CAST(json_extract(it.item, '$.id') AS BIGINT)
),
per_request AS (
  SELECT request_id,
         arg_min(item_error, pos) FILTER (WHERE item_error IS NOT NULL) AS item_error,
         COUNT(*) AS item_count,
         list_reduce(list_prepend(0.0::DOUBLE, list(price * qty ORDER BY pos)), lambda a, x: a + x) AS total
  FROM checked GROUP BY request_id
),
judged AS (
  SELECT q.request_id,
         CASE WHEN q.reqs IS NULL THEN 'Field requests is missing.'
              WHEN pr.item_error IS NOT NULL THEN pr.item_error
              WHEN q.address IS NULL OR q.address = '' THEN 'Field address is missing.'
              WHEN NOT regexp_full_match(q.address, '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
         END AS error,
         COALESCE(pr.total, 0.0) AS total, CAST(COALESCE(pr.item_count, 0) AS INTEGER) AS item_count
  FROM q LEFT JOIN per_request pr ON pr.request_id = q.request_id
)
SELECT request_id, error,
       CASE WHEN error IS NULL THEN total END AS total,
       CASE WHEN error IS NULL THEN item_count END AS item_count
FROM judged
) v JOIN (SELECT DISTINCT ON (request_id) request_id, ts FROM order_requests ORDER BY request_id) t USING (request_id)
UNION ALL
SELECT 'order_events' AS log, v.request_id, t.ts, v.error FROM (
-- Replay of every order event in request order per order, with verdict and resulting state.
-- Sequential replay: one recursive step per request of each order.
WITH RECURSIVE
ev0 AS (SELECT DISTINCT ON (request_id) * FROM order_events  ORDER BY request_id),
ev1 AS (
  SELECT *,
         order_ref IS NULL OR (json_valid(order_ref) AND json_type(order_ref::JSON) = 'NULL') AS ref_missing,
         CASE WHEN json_valid(order_ref) AND json_type(order_ref::JSON) IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(order_ref::JSON AS BIGINT) > 0 THEN TRY_CAST(order_ref::JSON AS BIGINT) END AS order_id
  FROM ev0
),
start AS (
  SELECT o.order_id, o.total, o.status, e.held, e.courier_address, e.customer_address, e.owner_address
  FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
),
ev AS (
  SELECT ev1.*, ROW_NUMBER() OVER (PARTITION BY ev1.order_id ORDER BY ev1.request_id) AS rn
  FROM ev1 JOIN start s ON s.order_id = ev1.order_id
),
steps AS (
  SELECT s.order_id, 0::BIGINT AS rn, s.status, s.held, s.courier_address AS courier,
         NULL::BIGINT AS request_id, NULL::VARCHAR AS error, NULL::BIGINT AS released, NULL::VARCHAR AS courier_at
  FROM start s WHERE s.order_id IN (SELECT order_id FROM ev)
  UNION ALL
  SELECT x.order_id, x.rn,
         CASE WHEN x.err IS NULL AND x.kind = 'pick_up' THEN 1 WHEN x.err IS NULL AND x.kind = 'deliver' THEN 2 ELSE x.status END,
         CASE WHEN x.err IS NULL AND x.kind = 'pay' THEN CAST(trunc(x.total) AS BIGINT)
              WHEN x.err IS NULL AND x.kind = 'deliver' THEN 0 ELSE x.held END,
         CASE WHEN x.err IS NULL AND x.kind = 'pick_up' THEN '0x' || lower(right(x.address, 40)) ELSE x.courier END,
         x.request_id, x.err,
         CASE WHEN x.err IS NULL AND x.kind = 'deliver' THEN x.held END,
         CASE WHEN x.err IS NULL AND x.kind = 'deliver' THEN x.courier END
  FROM (
    SELECT st.status, st.held, st.courier, e.order_id, e.rn, e.request_id, e.kind, e.address, s.total,
           CASE
             WHEN e.kind NOT IN ('pay', 'pick_up', 'deliver') THEN 'Unknown request.'
             WHEN e.kind = 'pay' THEN CASE
               WHEN e.has_keys IS NOT TRUE THEN 'Missing keys.'
               WHEN e.has_passphrase IS NOT TRUE THEN 'Missing passphrase.'
               WHEN e.credentials_ok IS NOT TRUE THEN 'Invalid credentials.'
               WHEN e.balance IS NULL OR e.balance < s.total THEN 'Insufficient funds.'
               WHEN st.held > 0 THEN 'Transfer already complete.'
               WHEN NOT (COALESCE(regexp_full_match(e.address, '(0[xX])?[0-9a-fA-F]{40}'), FALSE)
                         AND regexp_full_match(s.customer_address, '(0[xX])?[0-9a-fA-F]{40}')
                         AND lower(right(e.address, 40)) = lower(right(s.customer_address, 40)))
                 THEN 'Only customer can send money.' END
             WHEN e.kind = 'pick_up' THEN CASE
               WHEN st.status IS DISTINCT FROM 0 THEN 'Invalid order id.'
               WHEN e.address IS NULL OR e.address = '' THEN 'Missing address.'
               WHEN NOT regexp_full_match(e.address, '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
               WHEN st.held = 0 THEN 'Transfer not complete.' END
             ELSE CASE
               WHEN st.status IS DISTINCT FROM 1 THEN 'Invalid order id.'
               WHEN e.has_keys IS NOT TRUE THEN 'Missing keys.'
               WHEN e.has_passphrase IS NOT TRUE THEN 'Missing passphrase.'
               WHEN e.credentials_ok IS NOT TRUE THEN 'Invalid credentials.'
               WHEN NOT (COALESCE(regexp_full_match(e.address, '(0[xX])?[0-9a-fA-F]{40}'), FALSE)
                         AND regexp_full_match(s.customer_address, '(0[xX])?[0-9a-fA-F]{40}')
                         AND lower(right(e.address, 40)) = lower(right(s.customer_address, 40)))
                 THEN 'Invalid customer account.'
               WHEN st.held = 0 THEN 'Transfer not complete.' END
           END AS err
    FROM steps st
    JOIN ev e ON e.order_id = st.order_id AND e.rn = st.rn + 1
    JOIN start s ON s.order_id = e.order_id
  ) x
),
verdicts AS (
  SELECT ev1.request_id, ev1.ts, ev1.kind, ev1.address, ev1.order_id,
         CASE WHEN st.request_id IS NOT NULL THEN st.error
              WHEN ev1.kind IS NULL OR ev1.kind NOT IN ('pay', 'pick_up', 'deliver') THEN 'Unknown request.'
              WHEN ev1.ref_missing THEN 'Missing order id.'
              ELSE 'Invalid order id.' END AS error,
         st.status AS status_after, st.held AS held_after, st.released, st.courier_at,
         s.owner_address
  FROM ev1
  LEFT JOIN steps st ON st.request_id = ev1.request_id AND st.rn > 0
  LEFT JOIN start s ON s.order_id = ev1.order_id
),
settlements AS (
  SELECT request_id, ts, order_id, owner_address, courier_at AS courier_address, released,
         CAST(floor(released * 80 / 100) AS BIGINT) AS owner_amount,
         CAST(floor(released * 20 / 100) AS BIGINT) AS courier_amount,
         CAST(released - floor(released * 80 / 100) - floor(released * 20 / 100) AS BIGINT) AS remainder
  FROM verdicts WHERE error IS NULL AND kind = 'deliver'
)
SELECT request_id, kind, order_id, error, CAST(status_after AS INTEGER) AS status_after, held_after FROM verdicts
) v JOIN (SELECT DISTINCT ON (request_id) request_id, ts FROM order_events ORDER BY request_id) t USING (request_id)
UNION ALL
SELECT 'access_log' AS log, v.request_id, t.ts, v.error FROM (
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
) v JOIN (SELECT DISTINCT ON (request_id) request_id, ts FROM access_log ORDER BY request_id) t USING (request_id)
UNION ALL
SELECT 'account_requests' AS log, v.request_id, t.ts, v.error FROM (
SELECT request_id, error FROM (
-- Sign-ups judged in request order: field checks, then the first valid request per untaken email wins.
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM account_requests
  WHERE kind IN ('register_customer', 'register_courier') ORDER BY request_id
),
s AS (
  SELECT request_id, email, CASE kind WHEN 'register_customer' THEN 1 ELSE 2 END AS role,
         CASE WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
              WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
              WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
              WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
              WHEN NOT regexp_full_match(email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}') THEN 'Invalid email.'
              WHEN length(password) < 8 THEN 'Invalid password.' END AS static_error
  FROM r
),
f AS (
  SELECT lower(email) AS k, MIN(request_id) AS first_id FROM s
  WHERE static_error IS NULL AND lower(email) NOT IN (SELECT lower(email) FROM users)
  GROUP BY 1
)
SELECT s.request_id, s.email, CAST(s.role AS INTEGER) AS role,
       COALESCE(s.static_error, CASE WHEN f.first_id = s.request_id THEN NULL ELSE 'Email already exists.' END) AS error
FROM s LEFT JOIN f ON f.k = lower(s.email)
)
UNION ALL
SELECT request_id, error FROM (
-- Login attempts judged against the user table, one account per (email, credential).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM account_requests WHERE kind = 'login' ORDER BY request_id),
u AS (
  SELECT lower(email) AS k, credential, arg_min(forename, user_id) AS forename, arg_min(surname, user_id) AS surname,
         arg_min(role, user_id) AS role
  FROM users GROUP BY 1, 2
),
j AS (
  SELECT r.request_id, r.email,
         CASE WHEN r.email IS NULL OR r.email = '' THEN 'Field email is missing.'
              WHEN r.password IS NULL OR r.password = '' THEN 'Field password is missing.'
              WHEN NOT regexp_full_match(r.email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}') THEN 'Invalid email.'
              WHEN u.k IS NULL THEN 'Invalid credentials.' END AS error,
         u.forename, u.surname, u.role
  FROM r LEFT JOIN u ON u.k = lower(r.email) AND u.credential = sha256(r.password)
)
SELECT request_id, email, error,
       CASE WHEN error IS NULL THEN forename END AS forename,
       CASE WHEN error IS NULL THEN surname END AS surname,
       CASE WHEN error IS NULL THEN CASE WHEN role = 0 THEN 'owner' WHEN role = 1 THEN 'customer' ELSE 'courier' END END AS role
FROM j
)
UNION ALL
SELECT request_id, error FROM (
-- Deletions in request order: the first n requests for an email are accepted, n being its accounts.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM account_requests WHERE kind = 'delete' ORDER BY request_id),
k AS (
  SELECT request_id, email, lower(email) AS k,
         ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY request_id) AS rn
  FROM r
),
c AS (SELECT lower(email) AS k, COUNT(*) AS n FROM users GROUP BY 1)
SELECT k.request_id, k.email,
       CASE WHEN k.k IS NOT NULL AND k.rn <= COALESCE(c.n, 0) THEN NULL ELSE 'Unknown user.' END AS error
FROM k LEFT JOIN c ON c.k = k.k
)
UNION ALL
SELECT request_id, 'Unknown request.' FROM (SELECT DISTINCT ON (request_id) * FROM account_requests ORDER BY request_id) WHERE kind IS NULL OR kind NOT IN ('register_customer', 'register_courier', 'login', 'delete')
) v JOIN (SELECT DISTINCT ON (request_id) request_id, ts FROM account_requests ORDER BY request_id) t USING (request_id)
) GROUP BY 1, 2, 3
