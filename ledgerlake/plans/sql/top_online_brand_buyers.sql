-- Ten eligible customers with the most distinct products of three brands in approved online orders.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved' AND online_order),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY product_id
            ORDER BY list_price DESC, brand ASC NULLS LAST, product_line ASC NULLS LAST,
                     product_class ASC NULLS LAST, product_size ASC NULLS LAST,
                     standard_cost ASC NULLS LAST) AS rn_
        FROM product_catalog) WHERE rn_ = 1
),
elig AS (
    SELECT s.* FROM s
    JOIN (SELECT state, AVG(property_valuation) AS m FROM s GROUP BY state) st ON st.state = s.state
    WHERE s.deceased_indicator = 'N' AND s.property_valuation > st.m
    QUALIFY ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY s.first_name NULLS LAST, s.last_name NULLS LAST) = 1
),
scores AS (
    SELECT o.customer_id, COUNT(DISTINCT l.product_id) AS score
    FROM o JOIN l ON l.order_id = o.order_id
    WHERE l.product_id IN (SELECT product_id FROM p
                           WHERE brand IN ('Alder Bikes', 'Corvo Cycles', 'Fennic Wheels'))
    GROUP BY o.customer_id
)
SELECT elig.customer_id, elig.first_name, elig.last_name
FROM elig JOIN scores ON scores.customer_id = elig.customer_id
ORDER BY scores.score DESC, elig.customer_id
LIMIT 10
