-- Mean confirmed revenue per (year, month) and market segment, rounded half up to 3 places, 0 where empty.
WITH b AS (
    SELECT year, month, market_segment,
           CAST((weekend_nights + week_nights) * CAST(avg_room_price AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS r
    FROM stay_bookings WHERE status = 'Not_Canceled'
),
agg AS (
    SELECT year, month, market_segment, SUM(r) AS s, COUNT(r) AS n FROM b GROUP BY ALL
),
mean AS (
    SELECT year, month, market_segment,
           CASE WHEN n = 0 THEN NULL
                ELSE CAST((2 * s * 1000 + n * 1000000) // (2 * n * 1000000) AS DOUBLE) / 1000 END AS m
    FROM agg
)
SELECT k.year, k.month,
       COALESCE(MAX(m) FILTER (WHERE market_segment = 'Aviation'), 0.0) AS Aviation,
       COALESCE(MAX(m) FILTER (WHERE market_segment = 'Complementary'), 0.0) AS Complementary,
       COALESCE(MAX(m) FILTER (WHERE market_segment = 'Corporate'), 0.0) AS Corporate,
       COALESCE(MAX(m) FILTER (WHERE market_segment = 'Offline'), 0.0) AS Offline,
       COALESCE(MAX(m) FILTER (WHERE market_segment = 'Online'), 0.0) AS Online
FROM (SELECT DISTINCT year, month FROM b) k LEFT JOIN mean USING (year, month)
GROUP BY k.year, k.month
ORDER BY k.year, k.month
