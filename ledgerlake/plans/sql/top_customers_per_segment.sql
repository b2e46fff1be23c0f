-- Top five customers by any-status spend in each wealth segment; amount > 0 only.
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
    SELECT s.first_name, COALESCE(s.last_name, 'n\a') AS last_name, s.wealth_segment,
           CAST(spend.amount AS DECIMAL(38,2)) AS amount,
           ROW_NUMBER() OVER (PARTITION BY s.wealth_segment ORDER BY spend.amount DESC, s.customer_id) AS rn
    FROM s JOIN spend ON s.customer_id = spend.customer_id
    WHERE spend.amount > 0
)
SELECT first_name, last_name, wealth_segment, amount, CAST(rn AS INTEGER) AS rn
FROM ranked WHERE rn <= 5
