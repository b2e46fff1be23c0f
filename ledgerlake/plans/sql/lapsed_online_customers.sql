-- Car owners outside Mass Customer, once per online order since 2018-01-01 that is not approved.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.customer_id AS id, s.first_name, s.last_name
FROM s JOIN o ON o.customer_id = s.customer_id
WHERE s.owns_car = 'Yes' AND s.wealth_segment <> 'Mass Customer'
  AND o.online_order AND o.order_date >= DATE '2018-01-01'
  AND (o.order_status IS NULL OR o.order_status <> 'Approved')
