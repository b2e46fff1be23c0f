-- Approved revenue and units per month of order_date and product brand.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved'),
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
SELECT CAST(YEAR(o.order_date) AS INTEGER) AS year, CAST(MONTH(o.order_date) AS INTEGER) AS month, p.brand,
       CAST(SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(CAST(l.quantity AS BIGINT)) AS BIGINT) AS units
FROM o JOIN l ON l.order_id = o.order_id JOIN p ON p.product_id = l.product_id
GROUP BY ALL
ORDER BY year, month, brand NULLS LAST
