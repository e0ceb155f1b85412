-- Bookings, confirmed revenue and mean coverage per airline.
SELECT airline, count(*) AS bookings, CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue,
       avg(payment_coverage_pct) AS avg_coverage_pct
FROM booking_analytics WHERE airline IS NOT NULL GROUP BY airline
