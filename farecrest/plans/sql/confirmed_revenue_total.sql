-- Total confirmed revenue and the number of bookings.
SELECT CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue, count(*) AS bookings
FROM booking_analytics
