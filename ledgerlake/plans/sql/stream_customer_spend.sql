-- Final per-customer spend once every line has arrived: distinct lines joined to distinct orders.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM (SELECT DISTINCT * FROM order_headers)),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.customer_id,
       CAST(SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount
FROM l JOIN o ON o.order_id = l.order_id
GROUP BY o.customer_id
