-- Account requests applied in request order per email (ignoring case) against
-- the user table as earlier sign-ups and deletions changed it.
WITH RECURSIVE
r0 AS (SELECT DISTINCT ON (request_id) * FROM account_requests ORDER BY request_id),
r AS (
  SELECT request_id, kind, email, password,
         CASE
           WHEN kind IN ('register_customer', 'register_courier') THEN CASE
             WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
             WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
             WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
             WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
             WHEN NOT regexp_full_match(email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}') THEN 'Invalid email.'
             WHEN length(password) < 8 THEN 'Invalid password.' END
           WHEN kind = 'login' THEN CASE
             WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
             WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
             WHEN NOT regexp_full_match(email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}') THEN 'Invalid email.' END
           WHEN kind = 'delete' THEN CASE WHEN email IS NULL THEN 'Unknown user.' END
           ELSE 'Unknown request.'
         END AS static_error,
         CASE WHEN email IS NOT NULL AND email <> '' THEN lower(email) END AS k
  FROM r0
),
keyed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY request_id) AS rn FROM r WHERE k IS NOT NULL),
base AS (
  SELECT lower(email) AS k, list({'user_id': user_id, 'credential': credential} ORDER BY user_id) AS accounts
  FROM users GROUP BY 1
),
steps(k, rn, accounts, request_id, error) AS (
  SELECT DISTINCT keyed.k, 0::BIGINT, COALESCE(base.accounts, []), NULL::BIGINT, NULL::VARCHAR
  FROM keyed LEFT JOIN base ON base.k = keyed.k
  UNION ALL
  SELECT x.k, x.rn,
         CASE WHEN x.err IS NULL AND x.kind IN ('register_customer', 'register_courier')
                THEN list_append(x.accounts, {'user_id': x.request_id + 1000000000000, 'credential': sha256(x.password)})
              WHEN x.err IS NULL AND x.kind = 'delete' THEN list_sort(x.accounts)[2:]
              ELSE x.accounts END,
         x.request_id, x.err
  FROM (
    SELECT s.accounts, e.k, e.rn, e.request_id, e.kind, e.password,
           CASE WHEN e.static_error IS NOT NULL THEN e.static_error
                WHEN e.kind IN ('register_customer', 'register_courier')
                  THEN CASE WHEN len(s.accounts) > 0 THEN 'Email already exists.' END
                WHEN e.kind = 'login'
                  THEN CASE WHEN len(list_filter(s.accounts, lambda a: a.credential = sha256(e.password))) = 0
                            THEN 'Invalid credentials.' END
                WHEN e.kind = 'delete' THEN CASE WHEN len(s.accounts) = 0 THEN 'Unknown user.' END
           END AS err
    FROM steps s JOIN keyed e ON e.k = s.k AND e.rn = s.rn + 1
  ) x
)
SELECT r.request_id, r.kind, r.email,
       CASE WHEN st.request_id IS NOT NULL THEN st.error
            ELSE COALESCE(r.static_error, CASE WHEN r.kind = 'delete' THEN 'Unknown user.' END) END AS error
FROM r LEFT JOIN steps st ON st.request_id = r.request_id AND st.rn > 0
