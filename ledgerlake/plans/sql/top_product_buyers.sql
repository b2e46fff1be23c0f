-- IT customers whose approved orders hold at least two of the five dearest Road products.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved'),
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
top5 AS (SELECT product_id FROM p WHERE product_line = 'Road' ORDER BY list_price DESC, product_id LIMIT 5),
bought AS (
    SELECT o.customer_id FROM o JOIN l ON l.order_id = o.order_id
    WHERE l.product_id IN (SELECT product_id FROM top5)
    GROUP BY o.customer_id HAVING COUNT(DISTINCT l.product_id) >= 2
)
SELECT s.customer_id AS id, s.first_name, s.last_name
FROM s JOIN bought ON bought.customer_id = s.customer_id
WHERE s.job_industry_category = 'IT'
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY s.first_name NULLS LAST, s.last_name NULLS LAST) = 1
ORDER BY id
