-- Brands with a product costing over 1500 and at least 1000 approved units overall.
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
),
units AS (
    SELECT p.brand, SUM(CAST(l.quantity AS BIGINT)) AS n
    FROM l JOIN o ON o.order_id = l.order_id JOIN p ON p.product_id = l.product_id
    WHERE o.order_status = 'Approved'
    GROUP BY p.brand
)
SELECT brand FROM units
WHERE n >= 1000
  AND EXISTS (SELECT 1 FROM p WHERE p.standard_cost > 1500 AND p.brand IS NOT DISTINCT FROM units.brand)
