-- Booked, confirmed and collected money and mean coverage, rounded.
SELECT CAST(round(sum(CAST(total_amount AS DECIMAL(28, 6))), 2) AS DOUBLE) AS booked_total,
       CAST(round(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))), 2) AS DOUBLE) AS confirmed_revenue,
       CAST(round(sum(CAST(approved_paid_amount AS DECIMAL(28, 6))), 2) AS DOUBLE) AS approved_paid,
       round(avg(payment_coverage_pct), 2) AS avg_coverage_pct
FROM booking_analytics
