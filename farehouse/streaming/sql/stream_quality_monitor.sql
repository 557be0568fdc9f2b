-- The feed's failed checks per hour of arrival and vendor.
-- uses: judged_deliveries
SELECT
    date_trunc('hour', received_at) AS hour_start,
    vendor_id,
    count() AS deliveries,
    count() FILTER (
        pickup_ts IS NULL OR dropoff_ts IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL
    ) AS null_rows,
    count() FILTER (payment_type NOT BETWEEN 1 AND 6) AS bad_payment,
    count() FILTER (
        epoch(date_trunc('second', dropoff_ts) - date_trunc('second', pickup_ts)) / 60
            NOT BETWEEN 0 AND 300
    ) AS bad_duration,
    count() FILTER (trip_distance NOT BETWEEN 0 AND 100) AS bad_distance,
    count() FILTER (
        (zone_fault <> 'dropoff_zone' AND pu_location_id IS NOT NULL)
        OR (zone_fault <> 'pickup_zone' AND do_location_id IS NOT NULL)
    ) AS unknown_zone,
    count() FILTER (epoch(received_at - dropoff_ts) > 3600) AS late_rows
FROM judged_deliveries
WHERE origin = 'feed'
GROUP BY ALL
