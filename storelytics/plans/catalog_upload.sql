-- Uploaded files applied one at a time in upload order against the growing catalog.
WITH RECURSIVE
l AS (SELECT DISTINCT ON (file, line_no) * FROM catalog_lines ORDER BY file, line_no),
f AS (
  SELECT file, line_no,
         CASE WHEN line = '' THEN 0
              ELSE length(regexp_replace(line, '"([^"]|"")*"', '', 'g'))
                   - length(replace(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 END AS n_fields,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM l
),
v AS (
  SELECT file, line_no, n_fields,
         CASE WHEN raw[2] LIKE '"%"' AND length(raw[2]) >= 2 THEN replace(raw[2][2:-2], '""', '"') ELSE raw[2] END AS name,
         CASE WHEN raw[3] LIKE '"%"' AND length(raw[3]) >= 2 THEN replace(raw[3][2:-2], '""', '"') ELSE raw[3] END AS price_raw
  FROM f
),
firsts AS (SELECT file, name, MIN(line_no) AS first_line FROM v WHERE n_fields >= 3 GROUP BY 1, 2),
lv AS (
  SELECT v.file, v.line_no, v.name,
         CASE WHEN v.n_fields < 3 THEN 'count'
              WHEN NOT regexp_full_match(v.price_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   OR NOT (TRY_CAST(trim(v.price_raw, E' \t\n\r\x0B\f') AS DOUBLE) > 0)
                   OR NOT isfinite(TRY_CAST(trim(v.price_raw, E' \t\n\r\x0B\f') AS DOUBLE)) THEN 'price'
              WHEN fi.first_line < v.line_no THEN 'name' END AS intrinsic
  FROM v LEFT JOIN firsts fi ON fi.file = v.file AND fi.name = v.name
),
files AS (
  SELECT lv.file, ROW_NUMBER() OVER (ORDER BY MIN(l.uploaded_at), lv.file) AS seq,
         MIN(l.uploaded_at) AS uploaded_at, MIN(l.uploaded_by) AS uploaded_by, COUNT(*) AS n_lines,
         list({'line_no': lv.line_no, 'name': lv.name, 'intrinsic': lv.intrinsic} ORDER BY lv.line_no) AS lines
  FROM lv JOIN l ON l.file = lv.file AND l.line_no = lv.line_no
  GROUP BY lv.file
),
run(seq, names, file, error, products_added) AS (
  SELECT 0::BIGINT, (SELECT COALESCE(list(DISTINCT lower(name)), []) FROM products), NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT
  UNION ALL
  SELECT x.seq,
         CASE WHEN x.bad IS NULL THEN list_concat(x.names, list_transform(x.lines, lambda e: lower(e.name))) ELSE x.names END,
         x.file,
         CASE WHEN x.bad IS NULL THEN NULL
              WHEN x.bad.intrinsic = 'count' THEN 'Incorrect number of values on line ' || x.bad.line_no || '.'
              WHEN x.bad.intrinsic = 'price' THEN 'Incorrect price on line ' || x.bad.line_no || '.'
              ELSE 'Product ' || x.bad.name || ' already exists.' END,
         CASE WHEN x.bad IS NULL THEN x.n_lines ELSE 0 END
  FROM (
    SELECT fl.seq, fl.file, fl.lines, fl.n_lines, r.names,
           list_filter(fl.lines, lambda e: e.intrinsic IS NOT NULL OR list_contains(r.names, lower(e.name)))[1] AS bad
    FROM run r JOIN files fl ON fl.seq = r.seq + 1
  ) x
)
SELECT file, error, CAST(products_added AS BIGINT) AS products_added FROM run WHERE seq > 0
