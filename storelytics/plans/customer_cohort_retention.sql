-- Monthly cohorts by first order and the share active in each later month.
WITH m AS (SELECT DISTINCT customer_email, CAST(date_trunc('month', created_at) AS DATE) AS month FROM store_orders),
c AS (SELECT customer_email, MIN(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, m.month) AS INTEGER) AS "offset", COUNT(*) AS customers,
       s.cohort_size, COUNT(*) / s.cohort_size AS share
FROM m JOIN c USING (customer_email) JOIN s USING (cohort)
GROUP BY c.cohort, 2, s.cohort_size
