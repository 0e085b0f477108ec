-- Customer emails connected through shared lower-cased payment addresses:
-- the transitive closure of "shares an address with", kept for groups of two or more.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT o.customer_email AS email, lower(e.customer_address) AS address
  FROM store_orders o JOIN escrows e ON e.escrow_id = o.escrow_id
),
linked AS (SELECT DISTINCT a.email AS src, b.email AS dst FROM edges a JOIN edges b USING (address)),
reach(src, dst) AS (
  SELECT src, dst FROM linked
  UNION
  SELECT r.src, l.dst FROM reach r JOIN linked l ON l.src = r.dst
),
groups AS (SELECT src AS email, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS group_size FROM reach GROUP BY src),
addresses AS (
  SELECT g.group_id, COUNT(DISTINCT e.address) AS addresses
  FROM groups g JOIN edges e ON e.email = g.email GROUP BY g.group_id
)
SELECT g.email AS customer_email, g.group_id, g.group_size, a.addresses
FROM groups g JOIN addresses a USING (group_id)
WHERE g.group_size >= 2
