-- Recency, frequency and spend of every customer_id with approved orders, each scored 1 to 5 by rank.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved'),
l AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
    SELECT order_id, SUM(CAST(quantity AS BIGINT) * CAST(item_list_price_at_sale AS DECIMAL(18,2))) AS revenue
    FROM l GROUP BY order_id
),
buyers AS (
    SELECT c.customer_id,
           CAST((SELECT MAX(order_date) FROM o) - MAX(c.last) AS INTEGER) AS recency_days,
           COUNT(*) AS orders, CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(38,2)) AS amount
    FROM (SELECT customer_id, order_id, MAX(order_date) AS last FROM o GROUP BY 1, 2) c
    LEFT JOIN per_order r USING (order_id)
    GROUP BY c.customer_id
)
SELECT customer_id, recency_days, orders, amount,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY amount) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
