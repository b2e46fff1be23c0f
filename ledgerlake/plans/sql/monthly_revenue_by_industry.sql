-- Approved revenue per (year, month) and customer industry; missing industry as n\a.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'Approved'),
l AS (SELECT DISTINCT * FROM order_lines),
rows_ AS (
    SELECT NULLIF(s.job_industry_category, 'n/a') AS industry,
           YEAR(o.order_date) AS year, MONTH(o.order_date) AS month,
           CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2)) AS r
    FROM o LEFT JOIN l ON l.order_id = o.order_id
           LEFT JOIN s ON s.customer_id = o.customer_id
)
SELECT COALESCE(industry, 'n\a') AS job_industry_category, CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month, CAST(SUM(r) AS DECIMAL(38,2)) AS revenue
FROM rows_
GROUP BY industry, year, month
ORDER BY year, month, job_industry_category
