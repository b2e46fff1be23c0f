-- Products by approved revenue, with the share reached and an A, B or C class.
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE order_id IN (SELECT order_id FROM order_headers WHERE order_status = 'Approved')),
r AS (
    SELECT p.product_id, CAST(COALESCE(SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue
    FROM (SELECT product_id FROM product_catalog UNION SELECT product_id FROM l) p LEFT JOIN l ON l.product_id = p.product_id
    GROUP BY p.product_id
),
c AS (
    SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS reached, SUM(revenue) OVER () AS total FROM r
)
SELECT product_id, revenue, 100 * CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN reached = revenue OR 100 * CAST(reached - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 80 THEN 'A'
            WHEN 100 * CAST(reached - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 95 THEN 'B' ELSE 'C' END AS class
FROM c
