-- Each booking with its arrival date (NULL when impossible), nights, revenue and confirmation flag.
SELECT ID, TRY_CAST(printf('%04d-%02d-%02d', year, month, date) AS DATE) AS arrival_date,
       CAST(weekend_nights + week_nights AS INTEGER) AS nights,
       CAST(weekend_nights + week_nights AS DOUBLE) * avg_room_price AS revenue,
       COALESCE(status = 'Not_Canceled', false) AS confirmed
FROM stay_bookings
