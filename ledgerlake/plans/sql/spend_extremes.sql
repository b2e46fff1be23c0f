-- Three lowest and three highest spenders with ties, ranked over every customer id with lines.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
spend AS (
    SELECT o.customer_id,
           SUM(CAST(l.quantity AS BIGINT) * CAST(l.item_list_price_at_sale AS DECIMAL(18,2))) AS amount
    FROM o JOIN l ON o.order_id = l.order_id
    GROUP BY o.customer_id
),
ranked AS (
    SELECT customer_id, amount,
           RANK() OVER (ORDER BY amount ASC) AS top3_min_amount,
           RANK() OVER (ORDER BY amount DESC) AS top3_max_amount
    FROM spend
)
SELECT s.first_name, COALESCE(s.last_name, 'n\a') AS last_name, CAST(r.amount AS DECIMAL(38,2)) AS amount,
       CAST(r.top3_min_amount AS INTEGER) AS top3_min_amount,
       CAST(r.top3_max_amount AS INTEGER) AS top3_max_amount
FROM ranked r JOIN s ON s.customer_id = r.customer_id
WHERE r.top3_min_amount <= 3 OR r.top3_max_amount <= 3
