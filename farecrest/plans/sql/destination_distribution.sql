-- Bookings per destination city.
SELECT destination_city, count(*) AS bookings FROM booking_analytics GROUP BY destination_city
