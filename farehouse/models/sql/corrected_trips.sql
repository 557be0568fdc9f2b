-- Each corrected trip's last correction as a fact row, unless that withdraws the trip.
-- uses: counting_corrections
SELECT
    trip_sk, vendor_id, pickup_ts, dropoff_ts, pickup_date, pickup_hour, pu_location_id,
    do_location_id, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, payment_type, trip_duration_min, source_month
FROM counting_corrections
QUALIFY change_type = 'upsert'
    AND row_number() OVER (PARTITION BY trip_sk ORDER BY ingested_at DESC, correction_id DESC) = 1
