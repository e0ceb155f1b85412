-- The ten destinations with the most confirmed revenue.
SELECT CAST(rank AS INTEGER) AS rank, destination_city, confirmed_revenue FROM (
    SELECT destination_city, confirmed_revenue,
           row_number() OVER (ORDER BY confirmed_revenue DESC, destination_city ASC NULLS LAST) AS rank
    FROM (SELECT destination_city, CAST(sum(CAST(confirmed_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS confirmed_revenue
          FROM booking_analytics GROUP BY destination_city)
) WHERE rank <= 10
