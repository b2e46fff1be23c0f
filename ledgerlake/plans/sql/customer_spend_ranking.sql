-- Every customer_id with lines, ranked by total spend from both ends, gaps after ties.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
spend AS (
    SELECT o.customer_id,
           CAST(SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount
    FROM o JOIN l ON o.order_id = l.order_id
    GROUP BY o.customer_id
)
SELECT customer_id, amount, RANK() OVER (ORDER BY amount DESC) AS rank_from_top, RANK() OVER (ORDER BY amount) AS rank_from_bottom
FROM spend
