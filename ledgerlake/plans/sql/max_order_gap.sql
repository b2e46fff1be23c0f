-- Longest gap in days between consecutive orders per (first_name, last_name, job_title).
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers
      WHERE customer_id IN (SELECT customer_id FROM shoppers)),
gaps AS (
    SELECT customer_id,
           DATEDIFF('day', order_date, LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) AS gap,
           COUNT(*) OVER (PARTITION BY customer_id) AS n
    FROM o
),
per_customer AS (
    SELECT customer_id, MAX(gap) AS gap FROM gaps WHERE n >= 2 GROUP BY customer_id
)
SELECT s.first_name, COALESCE(s.last_name, 'n\a') AS last_name, COALESCE(s.job_title, 'n\a') AS job_title,
       CAST(MAX(p.gap) AS INTEGER) AS max_interval_days
FROM per_customer p JOIN s ON s.customer_id = p.customer_id
GROUP BY s.first_name, s.last_name, s.job_title
ORDER BY max_interval_days DESC
