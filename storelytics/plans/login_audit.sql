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
