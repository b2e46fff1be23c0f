-- IT or Health customers with >= 3 approved orders with lines and revenue > 10000 in [2017-01-01, 2017-03-01).
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers
      WHERE order_status = 'Approved' AND order_date >= DATE '2017-01-01' AND order_date < DATE '2017-03-01'),
l AS (SELECT DISTINCT * FROM order_lines),
totals AS (
    SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS n,
           SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))) AS revenue
    FROM o JOIN l ON l.order_id = o.order_id
    GROUP BY o.customer_id
)
SELECT s.customer_id, s.first_name, s.last_name, s.job_industry_category
FROM s JOIN totals ON totals.customer_id = s.customer_id
WHERE s.job_industry_category IN ('IT', 'Health') AND totals.n >= 3 AND totals.revenue > 10000
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY s.first_name NULLS LAST, s.last_name NULLS LAST, s.job_industry_category) = 1
