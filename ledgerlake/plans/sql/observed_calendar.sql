-- Distinct arrival dates of the booking log as year-day-month text, impossible dates kept.
SELECT DISTINCT CAST(year AS VARCHAR) || '-' || lpad(CAST(date AS VARCHAR), 2, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS calendar_dt
FROM stay_bookings
