-- Bookings, confirmed revenue and mean coverage per hotel name.
SELECT hotel_name, count(*) AS bookings, CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue,
       avg(payment_coverage_pct) AS avg_coverage_pct
FROM booking_analytics WHERE hotel_name IS NOT NULL GROUP BY hotel_name
