-- Every delivered trip row, from a file, the feed or a correction, with its derived columns, its
-- key, the first validity rule it breaks (fault) and which of its zones is unknown (zone_fault).
-- uses: stg_trips_new_month
WITH messages AS (
    SELECT 'feed' AS origin, * FROM trip_feed
    UNION ALL BY NAME SELECT 'correction' AS origin, * FROM trip_corrections
),
deliveries AS (
    SELECT 'file' AS origin, * FROM stg_trips_new_month
    UNION ALL BY NAME
    SELECT * RENAME (
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_ts,
        tpep_dropoff_datetime AS dropoff_ts,
        pulocationid AS pu_location_id,
        dolocationid AS do_location_id
    )
    FROM messages
)
SELECT
    d.*,
    pickup_ts::DATE AS pickup_date,
    hour(pickup_ts)::INTEGER AS pickup_hour,
    (epoch(date_trunc('minute', dropoff_ts) - date_trunc('minute', pickup_ts)) / 60)::BIGINT
        AS trip_duration_min,
    md5(concat(
        vendor_id, '|', pickup_ts, '|', dropoff_ts, '|', pu_location_id, '|', do_location_id, '|',
        fare_amount, '|', if(total_amount = 0, 0, total_amount)
    ).regexp_replace('-?nan', 'NaN', 'g').replace('inf', 'Infinity')) AS trip_sk,
    CASE
        WHEN (fare_amount > 0) IS NOT TRUE THEN 'bad_fare'
        WHEN (trip_distance >= 0) IS NOT TRUE THEN 'bad_distance'
        WHEN (dropoff_ts >= pickup_ts) IS NOT TRUE THEN 'bad_times'
        WHEN trip_duration_min > 300 THEN 'too_long'
    END AS fault,
    CASE
        WHEN pickup.locationid IS NULL AND dropoff.locationid IS NULL THEN 'both_zones'
        WHEN pickup.locationid IS NULL THEN 'pickup_zone'
        WHEN dropoff.locationid IS NULL THEN 'dropoff_zone'
    END AS zone_fault
FROM deliveries d
LEFT JOIN zone_lookup pickup ON pickup.locationid = pu_location_id
LEFT JOIN zone_lookup dropoff ON dropoff.locationid = do_location_id
