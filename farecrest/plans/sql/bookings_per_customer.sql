-- Bookings, confirmed revenue and first booking per customer.
SELECT customer_id, count(*) AS bookings, CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue,
       min(booking_date) AS first_booking
FROM booking_analytics WHERE customer_id IS NOT NULL GROUP BY customer_id
