-- Accounts whose emails are equal ignoring case.
WITH k AS (SELECT user_id, email, lower(email) AS email_key FROM users),
g AS (SELECT email_key, COUNT(*) AS group_size FROM k GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT k.user_id, k.email, k.email_key, g.group_size FROM k JOIN g USING (email_key)
