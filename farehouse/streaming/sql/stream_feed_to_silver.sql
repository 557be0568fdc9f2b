-- The latest valid version of each trip in the feed.
-- uses: judged_deliveries
SELECT DISTINCT ON (trip_sk)
    vendor_id, pickup_ts, dropoff_ts, pickup_date, pickup_hour, pu_location_id, do_location_id,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, payment_type, trip_duration_min, message_id, received_at
FROM judged_deliveries
WHERE origin = 'feed' AND fault IS NULL AND zone_fault IS NULL
ORDER BY
    message_id DESC, received_at, passenger_count DESC, trip_distance DESC, extra DESC,
    mta_tax DESC, tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC, payment_type DESC
