-- Hours from accepted pick-up to accepted delivery per courier.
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
SELECT courier, COUNT(*) AS orders, AVG(h) AS mean_hours, MAX(h) AS max_hours FROM (SELECT p.courier, (epoch_us(d.ts) - epoch_us(p.ts)) / 3600000000.0 AS h FROM (SELECT order_id, MIN(request_id) AS rid, arg_min(ts, request_id) AS ts, arg_min('0x' || lower(right(address, 40)), request_id) AS courier FROM verdicts WHERE error IS NULL AND kind = 'pick_up' GROUP BY order_id) p JOIN (SELECT order_id, MIN(request_id) AS rid, arg_min(ts, request_id) AS ts FROM verdicts WHERE error IS NULL AND kind = 'deliver' GROUP BY order_id) d ON d.order_id = p.order_id AND d.rid > p.rid) GROUP BY courier
