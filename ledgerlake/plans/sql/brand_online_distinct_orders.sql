-- Per product brand, distinct approved online orders of IT customers containing it.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved' AND online_order),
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
q AS (
    SELECT l.order_id, p.brand FROM l JOIN p ON p.product_id = l.product_id
    WHERE l.order_id IN (SELECT order_id FROM o WHERE customer_id IN
                         (SELECT customer_id FROM shoppers WHERE job_industry_category = 'IT'))
),
brands AS (SELECT DISTINCT brand FROM p)
SELECT brands.brand,
       CAST((SELECT COUNT(DISTINCT order_id) FROM q WHERE q.brand IS NOT DISTINCT FROM brands.brand) AS BIGINT) AS num_orders
FROM brands
ORDER BY num_orders DESC, brands.brand NULLS LAST
