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
