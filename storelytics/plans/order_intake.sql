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
