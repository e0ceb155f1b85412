-- Share of bookings and of confirmed revenue per product type.
SELECT product_type, bookings,
       CAST(bookings * 100.0 / sum(bookings) OVER () AS DOUBLE) AS booking_share_pct,
       CAST(revenue AS DOUBLE) AS confirmed_revenue,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) * 100.0 / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share_pct
FROM (SELECT product_type, count(*) AS bookings, sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS revenue
      FROM booking_analytics GROUP BY product_type)
