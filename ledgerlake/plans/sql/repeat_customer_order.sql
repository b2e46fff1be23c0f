-- First order, by (order_date, order_id), of every known customer with two or more orders.
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE customer_id IN (SELECT customer_id FROM shoppers)),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY order_date, order_id, online_order NULLS LAST, order_status NULLS LAST) AS rn,
              COUNT(*) OVER (PARTITION BY customer_id) AS n
    FROM o
)
SELECT order_id, customer_id, order_date, online_order, order_status
FROM numbered WHERE rn = 1 AND n >= 2
ORDER BY order_id
