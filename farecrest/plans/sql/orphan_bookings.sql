-- Bookings with a NULL or unknown customer.
WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, customer_id FROM bookings WHERE booking_id IS NOT NULL),
     c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT count(*) FILTER (WHERE b.customer_id IS NULL OR c.customer_id IS NULL) AS orphans,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE b.customer_id IS NOT NULL AND c.customer_id IS NULL) AS unknown_customer
FROM b LEFT JOIN c ON b.customer_id = c.customer_id
