-- Pairs of products in one order, with confidence both ways and lift.
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.a AS product_a, p.b AS product_b, p.together AS orders_together,
       CAST(p.together AS DOUBLE) / x.orders AS confidence_a_to_b, CAST(p.together AS DOUBLE) / y.orders AS confidence_b_to_a,
       CAST(p.together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_lines) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs p JOIN n x ON x.product_id = p.a JOIN n y ON y.product_id = p.b
