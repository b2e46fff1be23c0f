-- NOT NULL and 128-character breaches per column of the four retail inputs, nonzero counts only.
SELECT * FROM (
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "first_name" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'gender' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'wealth_segment' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "wealth_segment" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'deceased_indicator' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "deceased_indicator" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'owns_car' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "owns_car" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'address' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "address" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'postcode' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "postcode" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'state' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "state" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'country' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "country" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'property_valuation' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "property_valuation" IS NULL) AS BIGINT) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers', 'first_name', 'max_length', CAST(COUNT(*) FILTER (WHERE length("first_name") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'last_name', 'max_length', CAST(COUNT(*) FILTER (WHERE length("last_name") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'gender', 'max_length', CAST(COUNT(*) FILTER (WHERE length("gender") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'job_title', 'max_length', CAST(COUNT(*) FILTER (WHERE length("job_title") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'job_industry_category', 'max_length', CAST(COUNT(*) FILTER (WHERE length("job_industry_category") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'wealth_segment', 'max_length', CAST(COUNT(*) FILTER (WHERE length("wealth_segment") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'deceased_indicator', 'max_length', CAST(COUNT(*) FILTER (WHERE length("deceased_indicator") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'owns_car', 'max_length', CAST(COUNT(*) FILTER (WHERE length("owns_car") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'address', 'max_length', CAST(COUNT(*) FILTER (WHERE length("address") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'postcode', 'max_length', CAST(COUNT(*) FILTER (WHERE length("postcode") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'state', 'max_length', CAST(COUNT(*) FILTER (WHERE length("state") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'shoppers', 'country', 'max_length', CAST(COUNT(*) FILTER (WHERE length("country") > 128) AS BIGINT) FROM shoppers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "order_id" IS NULL) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "order_date" IS NULL) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "order_status" IS NULL) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers', 'order_status', 'max_length', CAST(COUNT(*) FILTER (WHERE length("order_status") > 128) AS BIGINT) FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "order_item_id" IS NULL) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "order_id" IS NULL) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "quantity" IS NULL) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'item_list_price_at_sale' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "item_list_price_at_sale" IS NULL) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS violations FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'list_price' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE "list_price" IS NULL) AS BIGINT) AS violations FROM product_catalog
UNION ALL
SELECT 'product_catalog', 'brand', 'max_length', CAST(COUNT(*) FILTER (WHERE length("brand") > 128) AS BIGINT) FROM product_catalog
UNION ALL
SELECT 'product_catalog', 'product_line', 'max_length', CAST(COUNT(*) FILTER (WHERE length("product_line") > 128) AS BIGINT) FROM product_catalog
UNION ALL
SELECT 'product_catalog', 'product_class', 'max_length', CAST(COUNT(*) FILTER (WHERE length("product_class") > 128) AS BIGINT) FROM product_catalog
UNION ALL
SELECT 'product_catalog', 'product_size', 'max_length', CAST(COUNT(*) FILTER (WHERE length("product_size") > 128) AS BIGINT) FROM product_catalog
) WHERE violations > 0
