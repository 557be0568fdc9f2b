-- The business keys delivered more than once.
-- uses: stg_trips
SELECT
    vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount, total_amount,
    count() AS copies,
    count(DISTINCT (
        passenger_count, trip_distance, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, payment_type
    )) AS versions,
    min(source_month) AS first_source_month,
    max(source_month) AS last_source_month
FROM stg_trips
GROUP BY ALL
HAVING copies > 1
