-- Final per-day distinct approved online orders and customers once every order row has arrived.
SELECT order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_cnt,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS uq_customers_cnt
FROM order_headers
WHERE order_status = 'Approved' AND online_order
GROUP BY order_date
ORDER BY order_date
