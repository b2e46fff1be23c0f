-- Confirmed bookings and nights per arrival month, made at least so many days before.
WITH c AS (SELECT *, weekend_nights + week_nights AS n FROM stay_bookings WHERE status = 'Not_Canceled'),
leads AS (SELECT DISTINCT year, month, lead_time FROM c)
SELECT l.year, l.month, l.lead_time AS days_before, COUNT(*) AS bookings, CAST(SUM(c.n) AS BIGINT) AS nights,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM c a WHERE a.year = l.year AND a.month = l.month) AS booked_share
FROM leads l JOIN c ON c.year = l.year AND c.month = l.month AND c.lead_time >= l.lead_time
GROUP BY l.year, l.month, l.lead_time
