-- Per email (ignoring case): attempts, failures, longest run of consecutive failures, last failure time.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM account_requests WHERE kind = 'login' ORDER BY request_id),
u AS (SELECT DISTINCT lower(email) AS k, credential FROM users),
v AS (
  SELECT r.request_id, r.ts, r.email,
         (r.password IS NULL OR r.password = ''
          OR NOT regexp_full_match(r.email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}')
          OR u.k IS NULL) AS failed
  FROM r LEFT JOIN u ON u.k = lower(r.email) AND u.credential = sha256(r.password)
  WHERE r.email IS NOT NULL AND r.email <> ''
),
g AS (
  SELECT lower(email) AS email_key, request_id, ts, failed,
         ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY request_id)
         - ROW_NUMBER() OVER (PARTITION BY lower(email), failed ORDER BY request_id) AS grp
  FROM v
),
runs AS (SELECT email_key, MAX(n) AS longest FROM (SELECT email_key, grp, COUNT(*) AS n FROM g WHERE failed GROUP BY 1, 2) GROUP BY 1)
SELECT g.email_key, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE failed) AS failures,
       CAST(MAX(runs.longest) AS BIGINT) AS longest_streak,
       arg_max(ts, request_id) FILTER (WHERE failed) AS last_failure_ts
FROM g JOIN runs USING (email_key)
GROUP BY g.email_key
