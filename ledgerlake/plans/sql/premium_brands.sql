-- Brands whose approved units of products costing over 1500 exceed 1000.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY product_id
            ORDER BY list_price DESC, brand ASC NULLS LAST, product_line ASC NULLS LAST,
                     product_class ASC NULLS LAST, product_size ASC NULLS LAST,
                     standard_cost ASC NULLS LAST) AS rn_
        FROM product_catalog) WHERE rn_ = 1
)
SELECT p.brand
FROM l JOIN o ON o.order_id = l.order_id JOIN p ON p.product_id = l.product_id
WHERE o.order_status = 'Approved' AND p.standard_cost > 1500
GROUP BY p.brand
HAVING SUM(CAST(l.quantity AS BIGINT)) > 1000
