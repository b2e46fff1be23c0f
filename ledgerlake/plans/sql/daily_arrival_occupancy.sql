-- Guests arriving per day of 2017-2018 plus arrival keys outside it, as a percentage of 400 rooms.
WITH days AS (
    SELECT YEAR(d) AS y, MONTH(d) AS m, DAY(d) AS dd
    FROM generate_series(DATE '2017-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(d)
),
arr AS (
    SELECT year AS y, month AS m, date AS dd, SUM(n_adults + n_children) AS g
    FROM stay_bookings GROUP BY ALL
),
j AS (
    SELECT COALESCE(days.y, arr.y) AS y, COALESCE(days.m, arr.m) AS m, COALESCE(days.dd, arr.dd) AS dd,
           COALESCE(arr.g, 0) AS g
    FROM days FULL JOIN arr ON days.y = arr.y AND days.m = arr.m AND days.dd = arr.dd
)
SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST(dd AS VARCHAR), 2, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS calendar_dt,
       CAST(g AS BIGINT) AS num_guests, g * 100.0 / 400 AS proportion
FROM j ORDER BY y DESC, m DESC, dd DESC
