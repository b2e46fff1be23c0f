-- Every day 2017-04-01..2017-04-09 with approved online orders and distinct customers, zeros kept.
WITH o AS (SELECT DISTINCT * FROM order_headers),
days AS (SELECT CAST(d AS DATE) AS order_date
         FROM generate_series(DATE '2017-04-01', DATE '2017-04-09', INTERVAL 1 DAY) t(d)),
counts AS (
    SELECT order_date, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS c
    FROM o WHERE order_status = 'Approved' AND online_order
    GROUP BY order_date
)
SELECT days.order_date, CAST(COALESCE(n, 0) AS BIGINT) AS orders_cnt,
       CAST(COALESCE(c, 0) AS BIGINT) AS uq_customers_cnt
FROM days LEFT JOIN counts ON counts.order_date = days.order_date
ORDER BY days.order_date
