-- Distinct destination names as stored, with counts.
SELECT destination_city, count(*) AS bookings FROM booking_analytics
WHERE destination_city IS NOT NULL GROUP BY destination_city
