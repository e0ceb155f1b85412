-- The curated booking table from the five raw entities: one row per distinct booking id.
SELECT
    b.booking_id,
    b.iso_date AS booking_date,
    CAST(year(b.iso_date) AS INTEGER) AS booking_year,
    CAST(month(b.iso_date) AS INTEGER) AS booking_month,
    b.destination_city,
    b.product_type,
    b.status,
    c.customer_id,
    c.customer_name,
    c.country AS customer_country,
    f.airline,
    h.hotel_name,
    b.total_amount,
    CASE WHEN b.status = 'confirmed' THEN b.total_amount ELSE 0.0 END AS confirmed_revenue,
    CAST(coalesce(p.approved_money, 0) AS DOUBLE) AS approved_paid_amount,
    CAST(CAST(b.total_amount AS DECIMAL(28, 6)) - coalesce(p.approved_money, 0) AS DOUBLE) AS payment_gap,
    CASE WHEN b.total_amount > 0
         THEN CAST(coalesce(p.approved_money, 0) AS DOUBLE) * 100.0 / b.total_amount
         ELSE 0.0 END AS payment_coverage_pct,
    coalesce(b.status = 'confirmed', false) AS is_confirmed,
    coalesce(b.status = 'cancelled', false) AS is_cancelled,
    p.last_payment_method
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(booking_date, '\d{4}-\d{2}-\d{2}') AND substr(booking_date, 1, 4) <> '0000'
                THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END AS iso_date
    FROM (SELECT DISTINCT ON (booking_id) * FROM bookings WHERE booking_id IS NOT NULL)
) b
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, country
    FROM customers WHERE customer_id IS NOT NULL
    ORDER BY customer_id, customer_name NULLS FIRST, country NULLS FIRST
) c ON b.customer_id = c.customer_id
LEFT JOIN (
    SELECT DISTINCT ON (flight_id) flight_id, airline
    FROM flights WHERE flight_id IS NOT NULL ORDER BY flight_id, airline NULLS FIRST
) f ON b.flight_id = f.flight_id
LEFT JOIN (
    SELECT DISTINCT ON (hotel_id) hotel_id, hotel_name
    FROM hotels WHERE hotel_id IS NOT NULL ORDER BY hotel_id, hotel_name NULLS FIRST
) h ON b.hotel_id = h.hotel_id
LEFT JOIN (
    SELECT booking_id,
           sum(CAST(amount AS DECIMAL(28, 6))) AS approved_money,
           max(payment_method) AS last_payment_method
    FROM (SELECT DISTINCT ON (payment_id) * FROM payments WHERE payment_id IS NOT NULL)
    WHERE payment_status = 'approved' AND booking_id IS NOT NULL
    GROUP BY booking_id
) p ON b.booking_id = p.booking_id
