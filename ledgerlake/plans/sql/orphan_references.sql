-- Child rows and distinct keys whose non-null reference has no parent row, per relation.
SELECT 'order_headers.customer_id->shoppers.customer_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS orphan_keys
FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.order_id->order_headers.order_id', COUNT(*), COUNT(DISTINCT order_id)
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.product_id->product_catalog.product_id', COUNT(*), COUNT(DISTINCT product_id)
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'flat_transactions.customer_id->shoppers.customer_id', COUNT(*), COUNT(DISTINCT customer_id)
FROM flat_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'flat_transactions.product_id->product_catalog.product_id', COUNT(*), COUNT(DISTINCT product_id)
FROM flat_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'film_comments.movie_id->films._id', COUNT(*), COUNT(DISTINCT movie_id)
FROM film_comments WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT _id FROM films WHERE _id IS NOT NULL)
