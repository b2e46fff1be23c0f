-- Five repeat-guest IDs with the highest revenue and their percentage of all repeat-guest revenue.
WITH b AS (
    SELECT ID, CAST((weekend_nights + week_nights) * CAST(avg_room_price AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS r
    FROM stay_bookings WHERE repeated_guest = 1
),
per_id AS (SELECT ID, SUM(r) AS g FROM b GROUP BY ID),
total AS (SELECT SUM(g) AS t FROM per_id)
SELECT ID,
       CAST((2 * g * 1000 + 1000000) // (2 * 1000000) AS DOUBLE) / 1000 AS guest_revenue,
       CAST((2 * g * 100 * 1000 + t) // (2 * t) AS DOUBLE) / 1000 AS proportion
FROM per_id, total
ORDER BY g DESC NULLS LAST, ID
LIMIT 5
