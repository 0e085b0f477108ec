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
