-- Unaccepted payment codes per file and vendor.
-- uses: stg_trips
SELECT
    source_month, vendor_id, payment_type,
    count() AS failed_rows,
    sum(count()) OVER (PARTITION BY source_month, vendor_id)::BIGINT AS vendor_rows,
    failed_rows / vendor_rows * 100 AS failed_pct
FROM stg_trips
GROUP BY source_month, vendor_id, payment_type
QUALIFY payment_type NOT BETWEEN 1 AND 6
