-- January's trips that are valid by elapsed minutes, one copy of each.
-- uses: stg_trips_single_month
SELECT DISTINCT ON (
    vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount, total_amount
) *
FROM stg_trips_single_month
WHERE fare_amount > 0 AND trip_distance >= 0
    AND dropoff_ts >= pickup_ts AND trip_duration_min <= 300
    AND pu_location_id IN (SELECT locationid FROM zone_lookup)
    AND do_location_id IN (SELECT locationid FROM zone_lookup)
ORDER BY trip_distance DESC, tip_amount DESC, payment_type DESC
