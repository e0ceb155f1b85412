-- Confirmed revenue and bookings per calendar month.
SELECT booking_year, booking_month, CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue,
       count(*) AS bookings
FROM booking_analytics GROUP BY booking_year, booking_month
