-- Guests in house each night of 2017-2018 from confirmed stays, as a percentage of 400 rooms.
WITH stays AS (
    SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, date) AS DATE) AS arr,
           weekend_nights + week_nights AS n, n_adults + n_children AS g
    FROM stay_bookings
    WHERE status = 'Not_Canceled' AND weekend_nights + week_nights > 0
),
nights_ AS (
    SELECT CAST(arr + INTERVAL (i) DAY AS DATE) AS d, g
    FROM stays, range(0, 400) r(i)
    WHERE arr IS NOT NULL AND i < n
),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2017-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(d))
SELECT strftime(days.d, '%Y-%d-%m') AS calendar_dt,
       CAST(COALESCE(SUM(nights_.g), 0) AS BIGINT) AS num_guests,
       COALESCE(SUM(nights_.g), 0) * 100.0 / 400 AS proportion
FROM days LEFT JOIN nights_ ON nights_.d = days.d
GROUP BY days.d ORDER BY days.d DESC
