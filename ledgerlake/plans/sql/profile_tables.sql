-- Per column of the nine input tables: Spark type name, row count and non-null count.
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'brand' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("brand") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_line' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_line") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_class' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_class") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_size' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_size") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'list_price' AS column_name, 'float' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("list_price") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'standard_cost' AS column_name, 'float' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("standard_cost") AS BIGINT) AS non_null FROM product_catalog
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'first_name' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("first_name") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'last_name' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("last_name") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'gender' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("gender") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'DOB' AS column_name, 'date' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("DOB") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'job_title' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("job_title") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'job_industry_category' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("job_industry_category") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'wealth_segment' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("wealth_segment") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'deceased_indicator' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("deceased_indicator") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'owns_car' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("owns_car") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'address' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("address") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'postcode' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("postcode") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'state' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("state") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'country' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("country") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'property_valuation' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("property_valuation") AS BIGINT) AS non_null FROM shoppers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_id") AS BIGINT) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, 'date' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_date") AS BIGINT) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'online_order' AS column_name, 'boolean' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("online_order") AS BIGINT) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_status") AS BIGINT) AS non_null FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_item_id") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_id") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'double' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("quantity") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'item_list_price_at_sale' AS column_name, 'float' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("item_list_price_at_sale") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'item_standard_cost_at_sale' AS column_name, 'float' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("item_standard_cost_at_sale") AS BIGINT) AS non_null FROM order_lines
UNION ALL
SELECT 'flat_transactions' AS table_name, 'transaction_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("transaction_id") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'transaction_date' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("transaction_date") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'online_order' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("online_order") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'order_status' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("order_status") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'brand' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("brand") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'product_line' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_line") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'product_class' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_class") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'product_size' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_size") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'list_price' AS column_name, 'double' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("list_price") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'flat_transactions' AS table_name, 'standard_cost' AS column_name, 'double' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("standard_cost") AS BIGINT) AS non_null FROM flat_transactions
UNION ALL
SELECT 'films' AS table_name, '_id' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("_id") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'title' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("title") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'year' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("year") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'genres' AS column_name, 'array<string>' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("genres") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'runtime' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("runtime") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'cast' AS column_name, 'array<string>' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("cast") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'plot' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("plot") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'imdb' AS column_name, 'struct<rating:double,votes:bigint,id:bigint>' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("imdb") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'type' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("type") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'films' AS table_name, 'released' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("released") AS BIGINT) AS non_null FROM films
UNION ALL
SELECT 'film_comments' AS table_name, '_id' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("_id") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'film_comments' AS table_name, 'name' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("name") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'film_comments' AS table_name, 'email' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("email") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'film_comments' AS table_name, 'movie_id' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("movie_id") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'film_comments' AS table_name, 'text' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("text") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'film_comments' AS table_name, 'date' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("date") AS BIGINT) AS non_null FROM film_comments
UNION ALL
SELECT 'cinemas' AS table_name, '_id' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("_id") AS BIGINT) AS non_null FROM cinemas
UNION ALL
SELECT 'cinemas' AS table_name, 'theaterId' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("theaterId") AS BIGINT) AS non_null FROM cinemas
UNION ALL
SELECT 'cinemas' AS table_name, 'location' AS column_name, 'struct<address:struct<street1:string,city:string,state:string,zipcode:string>,geo:struct<type:string,coordinates:array<double>>>' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("location") AS BIGINT) AS non_null FROM cinemas
UNION ALL
SELECT 'stay_bookings' AS table_name, 'ID' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("ID") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'n_adults' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("n_adults") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'n_children' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("n_children") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'weekend_nights' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("weekend_nights") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'week_nights' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("week_nights") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'meal_plan' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("meal_plan") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'car_parking_space' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("car_parking_space") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'room_type' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("room_type") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'lead_time' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("lead_time") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'year' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("year") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'month' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("month") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'date' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("date") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'market_segment' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("market_segment") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'repeated_guest' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("repeated_guest") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'previous_cancellations' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("previous_cancellations") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'previous_bookings_not_canceled' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("previous_bookings_not_canceled") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'avg_room_price' AS column_name, 'double' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("avg_room_price") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'special_requests' AS column_name, 'int' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("special_requests") AS BIGINT) AS non_null FROM stay_bookings
UNION ALL
SELECT 'stay_bookings' AS table_name, 'status' AS column_name, 'string' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("status") AS BIGINT) AS non_null FROM stay_bookings
