-- Customers by month of first approved order, and how many of them order in each month up to the last.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM order_headers WHERE order_status = 'Approved'
),
firsts AS (SELECT customer_id, MIN(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS size FROM firsts GROUP BY 1),
grid AS (
    SELECT s.cohort, s.size, CAST(g.month AS DATE) AS month
    FROM sizes s, LATERAL (SELECT unnest(generate_series(CAST(s.cohort AS TIMESTAMP), (SELECT CAST(MAX(month) AS TIMESTAMP) FROM active), INTERVAL 1 MONTH)) AS month) g
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       g.size AS cohort_customers, COUNT(a.customer_id) AS active_customers, 100.0 * COUNT(a.customer_id) / g.size AS retention
FROM grid g
LEFT JOIN (SELECT f.cohort, a.month, a.customer_id FROM active a JOIN firsts f USING (customer_id)) a
  ON a.cohort = g.cohort AND a.month = g.month
GROUP BY g.cohort, g.month, g.size
