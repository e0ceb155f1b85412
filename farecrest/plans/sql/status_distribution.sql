-- Bookings per status.
SELECT status, count(*) AS bookings FROM booking_analytics GROUP BY status
