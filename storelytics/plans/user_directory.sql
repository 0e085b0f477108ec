-- Every account with its role label.
SELECT user_id, email, forename, surname,
       CASE WHEN role = 0 THEN 'owner' WHEN role = 1 THEN 'customer' WHEN role IS NOT NULL THEN 'courier' END AS role
FROM users
