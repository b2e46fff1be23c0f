-- Orders per month with the percentage cancelled, overall and among online orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
agg AS (
    SELECT YEAR(order_date) AS year, MONTH(order_date) AS month, COUNT(*) AS orders,
           COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS c,
           COUNT(*) FILTER (WHERE online_order) AS online_orders,
           COUNT(*) FILTER (WHERE online_order AND order_status = 'Cancelled') AS oc
    FROM o GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(orders AS BIGINT) AS orders,
       CAST((2 * CAST(c AS HUGEINT) * 100 * 1000 + orders) // (2 * orders) AS DOUBLE) / 1000 AS cancelled_share,
       CAST(online_orders AS BIGINT) AS online_orders,
       CASE WHEN online_orders = 0 THEN NULL
            ELSE CAST((2 * CAST(oc AS HUGEINT) * 100 * 1000 + online_orders) // (2 * online_orders) AS DOUBLE) / 1000
       END AS online_cancelled_share
FROM agg ORDER BY year, month
