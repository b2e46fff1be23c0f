-- Row counts of the five typed retail tables after markers are cleared, money is cast and repeats removed.
SELECT 'retail_customer' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT DISTINCT customer_id, CASE WHEN first_name IN ('', 'n/a', 'NaN') THEN NULL ELSE first_name END, CASE WHEN last_name IN ('', 'n/a', 'NaN') THEN NULL ELSE last_name END, CASE WHEN gender IN ('', 'n/a', 'NaN') THEN NULL ELSE gender END, DOB, CASE WHEN job_title IN ('', 'n/a', 'NaN') THEN NULL ELSE job_title END, CASE WHEN job_industry_category IN ('', 'n/a', 'NaN') THEN NULL ELSE job_industry_category END, CASE WHEN wealth_segment IN ('', 'n/a', 'NaN') THEN NULL ELSE wealth_segment END, CASE WHEN deceased_indicator IN ('', 'n/a', 'NaN') THEN NULL ELSE deceased_indicator END, CASE WHEN owns_car IN ('', 'n/a', 'NaN') THEN NULL ELSE owns_car END, CASE WHEN address IN ('', 'n/a', 'NaN') THEN NULL ELSE address END, CASE WHEN postcode IN ('', 'n/a', 'NaN') THEN NULL ELSE postcode END, CASE WHEN state IN ('', 'n/a', 'NaN') THEN NULL ELSE state END, CASE WHEN country IN ('', 'n/a', 'NaN') THEN NULL ELSE country END, property_valuation FROM shoppers)
UNION ALL
SELECT 'retail_orders', COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, online_order, CASE WHEN order_status IN ('', 'n/a', 'NaN') THEN NULL ELSE order_status END FROM order_headers)
UNION ALL
SELECT 'retail_order_items', COUNT(*) FROM (SELECT DISTINCT order_item_id, order_id, product_id, CAST(quantity AS BIGINT), CAST(item_list_price_at_sale AS DECIMAL(18,2)), CAST(item_standard_cost_at_sale AS DECIMAL(18,2)) FROM order_lines)
UNION ALL
SELECT 'retail_product', COUNT(*) FROM (SELECT DISTINCT product_id, CASE WHEN brand IN ('', 'n/a', 'NaN') THEN NULL ELSE brand END, CASE WHEN product_line IN ('', 'n/a', 'NaN') THEN NULL ELSE product_line END, CASE WHEN product_class IN ('', 'n/a', 'NaN') THEN NULL ELSE product_class END, CASE WHEN product_size IN ('', 'n/a', 'NaN') THEN NULL ELSE product_size END, CAST(list_price AS DECIMAL(18,2)), CAST(standard_cost AS DECIMAL(18,2)) FROM product_catalog)
UNION ALL
SELECT 'retail_product_cor', COUNT(DISTINCT product_id) FROM product_catalog
