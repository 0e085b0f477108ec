-- Every bad line of every uploaded file, each judged alone against the catalog.
WITH l AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM catalog_lines ORDER BY file, line_no),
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
judged AS (
  SELECT v.file, v.line_no,
         CASE WHEN v.n_fields < 3 THEN 'Incorrect number of values on line ' || v.line_no || '.'
              WHEN NOT regexp_full_match(v.price_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   OR NOT (TRY_CAST(trim(v.price_raw, E' \t\n\r\x0B\f') AS DOUBLE) > 0)
                   OR NOT isfinite(TRY_CAST(trim(v.price_raw, E' \t\n\r\x0B\f') AS DOUBLE))
                THEN 'Incorrect price on line ' || v.line_no || '.'
              WHEN f.first_line < v.line_no OR lower(v.name) IN (SELECT lower(name) FROM products)
                THEN 'Product ' || v.name || ' already exists.'
         END AS error
  FROM v LEFT JOIN firsts f ON f.file = v.file AND f.name = v.name
)
SELECT file, line_no, error FROM judged WHERE error IS NOT NULL
