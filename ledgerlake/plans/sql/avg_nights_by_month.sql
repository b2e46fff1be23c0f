-- Mean nights of confirmed bookings per arrival year and month, rounded half up to 3 places.
WITH agg AS (
    SELECT year, month, SUM(weekend_nights + week_nights) AS s, COUNT(*) AS n
    FROM stay_bookings WHERE status = 'Not_Canceled'
    GROUP BY year, month
)
SELECT year, month, CAST((2 * CAST(s AS HUGEINT) * 1000 + n) // (2 * n) AS DOUBLE) / 1000 AS avg_nights
FROM agg ORDER BY year, month
