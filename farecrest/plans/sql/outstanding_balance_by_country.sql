-- Money still owed on confirmed bookings per customer country.
SELECT customer_country, CAST(sum(CAST(payment_gap AS DECIMAL(28, 6))) AS DOUBLE) AS outstanding, count(*) AS bookings
FROM booking_analytics WHERE is_confirmed GROUP BY customer_country
