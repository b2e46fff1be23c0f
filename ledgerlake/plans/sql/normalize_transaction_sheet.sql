-- Transactions table of the normalized transaction sheet: ids numbered by each value's smallest transaction_id.
WITH t AS (SELECT DISTINCT * FROM flat_transactions),
statuses AS (SELECT order_status, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), order_status NULLS LAST) AS order_status_id
    FROM t GROUP BY order_status),
brands AS (SELECT brand, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), brand NULLS LAST) AS brand_id
    FROM t GROUP BY brand),
lines_ AS (SELECT product_line, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), product_line NULLS LAST) AS product_line_id
    FROM t GROUP BY product_line),
classes AS (SELECT product_class, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), product_class NULLS LAST) AS product_class_id
    FROM t GROUP BY product_class),
sizes AS (SELECT product_size, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), product_size NULLS LAST) AS product_size_id
    FROM t GROUP BY product_size),
coded AS (SELECT t.*, statuses.order_status_id, brands.brand_id, lines_.product_line_id,
    classes.product_class_id, sizes.product_size_id FROM t
    LEFT JOIN statuses ON t.order_status IS NOT DISTINCT FROM statuses.order_status
    LEFT JOIN brands ON t.brand IS NOT DISTINCT FROM brands.brand
    LEFT JOIN lines_ ON t.product_line IS NOT DISTINCT FROM lines_.product_line
    LEFT JOIN classes ON t.product_class IS NOT DISTINCT FROM classes.product_class
    LEFT JOIN sizes ON t.product_size IS NOT DISTINCT FROM sizes.product_size),
products AS (SELECT brand_id, product_line_id, product_class_id, product_size_id, list_price, standard_cost, ROW_NUMBER() OVER (ORDER BY MIN(transaction_id), brand_id NULLS LAST, product_line_id NULLS LAST, product_class_id NULLS LAST, product_size_id NULLS LAST, list_price NULLS LAST, standard_cost NULLS LAST) AS new_product_id
    FROM coded GROUP BY brand_id, product_line_id, product_class_id, product_size_id, list_price, standard_cost)
SELECT c.transaction_id, c.customer_id, CAST(c.transaction_date AS DATE) AS transaction_date, c.online_order,
       CAST(c.order_status_id AS BIGINT) AS order_status_id, CAST(p.new_product_id AS BIGINT) AS product_id
FROM coded c LEFT JOIN products p ON c.brand_id IS NOT DISTINCT FROM p.brand_id AND c.product_line_id IS NOT DISTINCT FROM p.product_line_id AND c.product_class_id IS NOT DISTINCT FROM p.product_class_id AND c.product_size_id IS NOT DISTINCT FROM p.product_size_id AND c.list_price IS NOT DISTINCT FROM p.list_price AND c.standard_cost IS NOT DISTINCT FROM p.standard_cost
