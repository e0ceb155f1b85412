-- Bookings overall, cancelled, confirmed and the rest.
SELECT count(*) AS bookings, count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_confirmed) AS confirmed,
       count(*) - count(*) FILTER (WHERE is_cancelled) - count(*) FILTER (WHERE is_confirmed) AS other
FROM booking_analytics
