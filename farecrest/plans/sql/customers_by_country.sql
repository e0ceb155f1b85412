-- Exact distinct customers per country, ranked.
SELECT customer_country, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, customer_country ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT customer_country, count(DISTINCT customer_id) AS customers
      FROM booking_analytics WHERE customer_id IS NOT NULL GROUP BY customer_country)
