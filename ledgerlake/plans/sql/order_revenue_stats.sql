-- Per customer statistics over whole orders: total, largest, smallest, count and mean order amount.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
ids AS (SELECT DISTINCT customer_id FROM shoppers),
per_order AS (
    SELECT order_id, SUM(CAST(quantity AS BIGINT) * CAST(item_list_price_at_sale AS DECIMAL(18,2))) AS amt
    FROM l GROUP BY order_id
),
orders_ AS (
    SELECT o.customer_id, o.order_id, per_order.amt
    FROM o LEFT JOIN per_order ON per_order.order_id = o.order_id
)
SELECT ids.customer_id,
       CAST(SUM(amt) AS DECIMAL(38,2)) AS sum_revenue,
       CAST(MAX(amt) AS DECIMAL(38,2)) AS max_revenue,
       CAST(MIN(amt) AS DECIMAL(38,2)) AS min_revenue,
       CAST(COUNT(orders_.order_id) AS BIGINT) AS num_orders,
       CAST(CASE WHEN COUNT(amt) = 0 THEN NULL
                 ELSE TRUNC(CAST(SUM(amt) * 100 AS HUGEINT) / COUNT(amt)) / 100 END AS DECIMAL(38,2)) AS avg_revenue
FROM ids LEFT JOIN orders_ ON orders_.customer_id = ids.customer_id
GROUP BY ids.customer_id
