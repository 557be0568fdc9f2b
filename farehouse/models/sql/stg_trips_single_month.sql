-- January's rows with pickup date, pickup hour and elapsed minutes.
-- uses: stg_trips
SELECT
    vendor_id, pickup_ts, dropoff_ts,
    pickup_ts::DATE AS pickup_date,
    hour(pickup_ts)::INTEGER AS pickup_hour,
    pu_location_id, do_location_id, trip_distance, fare_amount, tip_amount, total_amount,
    payment_type,
    epoch(date_trunc('second', dropoff_ts) - date_trunc('second', pickup_ts)) / 60
        AS trip_duration_min
FROM stg_trips
WHERE source_month = '2024-01'
