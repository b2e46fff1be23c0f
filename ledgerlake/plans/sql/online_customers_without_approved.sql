-- Car owners outside Mass Customer with no approved online order since 2018-01-01.
WITH s AS (
    SELECT * FROM shoppers
    WHERE owns_car = 'Yes' AND wealth_segment <> 'Mass Customer'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY first_name NULLS LAST, last_name NULLS LAST) = 1),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.customer_id AS id, s.first_name, s.last_name
FROM s
WHERE NOT EXISTS (
      SELECT 1 FROM o
      WHERE o.customer_id = s.customer_id AND o.online_order
        AND o.order_status = 'Approved' AND o.order_date >= DATE '2018-01-01')
