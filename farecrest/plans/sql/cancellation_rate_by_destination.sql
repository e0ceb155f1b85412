-- Cancelled share of all bookings per destination.
SELECT destination_city, count(*) AS bookings, count(*) FILTER (WHERE is_cancelled) AS cancelled,
       CAST(count(*) FILTER (WHERE is_cancelled) * 100.0 / count(*) AS DOUBLE) AS cancellation_rate_pct
FROM booking_analytics GROUP BY destination_city
