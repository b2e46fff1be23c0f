-- Every distinct order line with its order, customer and product; ambiguous ids give NULL.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT * FROM (SELECT DISTINCT * FROM order_headers) QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1),
s AS (SELECT * FROM (SELECT DISTINCT * FROM shoppers) QUALIFY COUNT(*) OVER (PARTITION BY customer_id) = 1),
p AS (
    SELECT * FROM product_catalog QUALIFY ROW_NUMBER() OVER (
        PARTITION BY product_id
        ORDER BY list_price DESC, brand ASC NULLS LAST, product_line ASC NULLS LAST, product_class ASC NULLS LAST,
                 product_size ASC NULLS LAST, standard_cost ASC NULLS LAST) = 1
)
SELECT l.order_item_id, l.order_id, o.order_date, o.online_order, o.order_status, o.customer_id,
       s.job_industry_category, s.wealth_segment, s.state, l.product_id, p.brand, p.product_line, l.quantity,
       CAST(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2)) AS DECIMAL(38,2)) AS revenue,
       CAST(CAST(l.quantity AS BIGINT) * CAST(l.item_standard_cost_at_sale AS DECIMAL(18,2)) AS DECIMAL(38,2)) AS cost
FROM l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN s ON s.customer_id = o.customer_id LEFT JOIN p ON p.product_id = l.product_id
