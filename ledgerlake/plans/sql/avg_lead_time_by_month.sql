-- Mean lead time of confirmed bookings per arrival month, years pooled, rounded half up to 3 places.
WITH agg AS (
    SELECT month, SUM(lead_time) AS s, COUNT(*) AS n
    FROM stay_bookings WHERE status = 'Not_Canceled' GROUP BY month
)
SELECT month, CAST((2 * CAST(s AS HUGEINT) * 1000 + n) // (2 * n) AS DOUBLE) / 1000 AS avg_lead_time
FROM agg ORDER BY month
