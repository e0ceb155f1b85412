-- Mean booked value of confirmed bookings per product type.
SELECT product_type, CAST(avg(CAST(total_amount AS DECIMAL(28, 6))) AS DOUBLE) AS average_ticket, count(*) AS bookings
FROM booking_analytics WHERE is_confirmed GROUP BY product_type
