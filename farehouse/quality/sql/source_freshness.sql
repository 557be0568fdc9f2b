-- How close each vendor's data comes to the end of each file's month.
-- uses: stg_trips_new_month
WITH bounded AS (
    SELECT *, (source_month || '-01')::TIMESTAMP AS opens, opens + INTERVAL 1 MONTH AS closes
    FROM stg_trips_new_month
)
SELECT
    source_month, vendor_id,
    count() FILTER (pickup_ts < opens) AS rows_before,
    count() FILTER (pickup_ts >= opens AND pickup_ts < closes) AS rows_within,
    count() FILTER (pickup_ts >= closes) AS rows_after,
    max(pickup_ts) FILTER (pickup_ts < closes) AS latest_pickup_ts,
    (epoch_us(closes) - epoch_us(latest_pickup_ts)) // 1000000 AS lag_seconds,
    CASE WHEN lag_seconds <= 3600 THEN 'pass' WHEN lag_seconds <= 86400 THEN 'warn' ELSE 'error' END
        AS status
FROM bounded
GROUP BY source_month, vendor_id, closes
