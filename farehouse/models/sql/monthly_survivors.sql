-- The best valid delivery of each trip within each of the four files, whatever its zones.
-- uses: judged_deliveries
SELECT DISTINCT ON (trip_sk, source_month)
    trip_sk, vendor_id, pickup_ts, dropoff_ts, pickup_date, pickup_hour, pu_location_id,
    do_location_id, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, payment_type, trip_duration_min,
    source_month, zone_fault
FROM judged_deliveries
WHERE origin = 'file' AND fault IS NULL
ORDER BY
    passenger_count DESC, trip_distance DESC, extra DESC, mta_tax DESC, tip_amount DESC,
    tolls_amount DESC, improvement_surcharge DESC, payment_type DESC
