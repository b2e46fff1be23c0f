-- Approved online orders and distinct customers per day, 2017-04-01 to 2017-04-09 inclusive.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS orders_cnt,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS uq_customers_cnt
FROM o
WHERE order_status = 'Approved' AND online_order
  AND order_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-09'
GROUP BY order_date
ORDER BY order_date
