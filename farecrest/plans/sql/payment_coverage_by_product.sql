-- Mean per-booking coverage and value-weighted coverage per product type.
SELECT product_type, avg(payment_coverage_pct) AS avg_coverage_pct,
       CASE WHEN sum(CAST(total_amount AS DECIMAL(28, 6))) <> 0
            THEN CAST(sum(CAST(approved_paid_amount AS DECIMAL(28, 6))) AS DOUBLE) * 100.0
                 / CAST(sum(CAST(total_amount AS DECIMAL(28, 6))) AS DOUBLE) END AS global_coverage_pct
FROM booking_analytics GROUP BY product_type
