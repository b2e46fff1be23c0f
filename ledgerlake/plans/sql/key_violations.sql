-- Key values that are NULL or occur on more than one row, with copies and distinct whole rows.
SELECT 'shoppers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value,
       COUNT(*) AS copies, COUNT(DISTINCT t) AS distinct_rows
FROM shoppers t GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_headers', CAST(order_id AS VARCHAR), COUNT(*), COUNT(DISTINCT t)
FROM order_headers t GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_lines', CAST(order_item_id AS VARCHAR), COUNT(*), COUNT(DISTINCT t)
FROM order_lines t GROUP BY order_item_id HAVING order_item_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'product_catalog', CAST(product_id AS VARCHAR), COUNT(*), COUNT(DISTINCT t)
FROM product_catalog t GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'stay_bookings', CAST(ID AS VARCHAR), COUNT(*), COUNT(DISTINCT t)
FROM stay_bookings t GROUP BY ID HAVING ID IS NULL OR COUNT(*) > 1
