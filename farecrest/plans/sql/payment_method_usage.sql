-- Bookings per final approved payment method.
SELECT last_payment_method, count(*) AS bookings FROM booking_analytics
WHERE last_payment_method IS NOT NULL GROUP BY last_payment_method
