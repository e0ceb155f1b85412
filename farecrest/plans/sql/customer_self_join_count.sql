-- Ordered pairs of bookings sharing a customer.
SELECT CAST(coalesce(sum(n * n), 0) AS BIGINT) AS pairs
FROM (SELECT customer_id, count(*) AS n FROM booking_analytics WHERE customer_id IS NOT NULL GROUP BY customer_id)
