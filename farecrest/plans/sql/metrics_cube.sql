-- All standing metrics for every combination of the four dimensions, totals included.
SELECT concat_ws(',', CASE WHEN grouping(destination_city) = 0 THEN 'destination_city' END,
                 CASE WHEN grouping(product_type) = 0 THEN 'product_type' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(booking_year) = 0 THEN 'booking_year' END) AS grouped_by,
       destination_city, product_type, customer_country, booking_year,
       count(*) AS bookings, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue,
       count(*) FILTER (is_cancelled) * 100.0::DOUBLE / count(*) AS cancellation_rate_pct,
       avg(payment_coverage_pct) AS avg_coverage_pct,
       CASE WHEN sum(CAST(total_amount AS DECIMAL(28, 6))) <> 0
            THEN CAST(sum(CAST(approved_paid_amount AS DECIMAL(28, 6))) AS DOUBLE) * 100.0
                 / CAST(sum(CAST(total_amount AS DECIMAL(28, 6))) AS DOUBLE) END AS global_coverage_pct,
       CAST(round(sum(CAST(payment_gap AS DECIMAL(28, 6))) FILTER (is_confirmed), 2) AS DOUBLE) AS outstanding,
       avg(total_amount) FILTER (is_confirmed) AS average_ticket
FROM booking_analytics GROUP BY CUBE (destination_city, product_type, customer_country, booking_year)
