-- Three months of 2018 with the highest percentage of cancelled bookings.
WITH agg AS (
    SELECT month, COUNT(*) FILTER (WHERE status = 'Canceled') AS c, COUNT(*) AS n
    FROM stay_bookings WHERE year = 2018 GROUP BY month
),
rates AS (
    SELECT month, CAST((2 * CAST(c AS HUGEINT) * 100 * 1000 + n) // (2 * n) AS DOUBLE) / 1000 AS Cancel_proportion
    FROM agg
)
SELECT month, Cancel_proportion FROM rates ORDER BY Cancel_proportion DESC, month LIMIT 3
