-- All rows of the four monthly files under the staging names, with the optional columns.
SELECT
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts,
    pulocationid AS pu_location_id,
    dolocationid AS do_location_id,
    passenger_count::DOUBLE AS passenger_count,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount,
    payment_type::INTEGER AS payment_type,
    source_month, store_and_fwd_flag, airport_fee
FROM (
    SELECT '2024-01' AS source_month, * FROM trips_2024_01
    UNION ALL BY NAME SELECT '2024-02' AS source_month, * FROM trips_2024_02
    UNION ALL BY NAME SELECT '2024-03' AS source_month, * FROM trips_2024_03
    UNION ALL BY NAME SELECT '2024-04' AS source_month, * FROM trips_2024_04
)
