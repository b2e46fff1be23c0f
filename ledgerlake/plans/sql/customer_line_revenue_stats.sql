-- Per customer statistics of truncated line revenue over customer-order-line rows, any status.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
ids AS (SELECT DISTINCT customer_id FROM shoppers),
rows_ AS (
    SELECT ids.customer_id, o.order_id,
           CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2)) AS r
    FROM ids LEFT JOIN o ON o.customer_id = ids.customer_id
             LEFT JOIN l ON l.order_id = o.order_id
)
SELECT customer_id,
       CAST(SUM(r) AS DECIMAL(38,2)) AS sum_revenue,
       CAST(MAX(r) AS DECIMAL(38,2)) AS max_revenue,
       CAST(MIN(r) AS DECIMAL(38,2)) AS min_revenue,
       CAST(COUNT(order_id) AS BIGINT) AS num_orders,
       CAST(CASE WHEN COUNT(r) = 0 THEN NULL
                 ELSE TRUNC(CAST(SUM(r) * 100 AS HUGEINT) / COUNT(r)) / 100 END AS DECIMAL(38,2)) AS avg_revenue
FROM rows_
GROUP BY customer_id
