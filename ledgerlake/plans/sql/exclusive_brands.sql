-- Brands bought in approved orders by Financial Services customers and never by IT customers.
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
sold AS (
    SELECT s.job_industry_category, p.brand
    FROM o JOIN s ON s.customer_id = o.customer_id
           JOIN l ON l.order_id = o.order_id
           JOIN p ON p.product_id = l.product_id
)
SELECT brand
FROM sold
GROUP BY brand
HAVING BOOL_OR(job_industry_category = 'Financial Services') AND NOT COALESCE(BOOL_OR(job_industry_category = 'IT'), FALSE)
