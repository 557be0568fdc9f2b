-- The trips that a refund row reverses.
-- uses: fact_trip, stg_trips
SELECT
    f.trip_sk, f.pickup_date, f.vendor_id, f.total_amount,
    count() AS refund_rows,
    min(r.source_month) AS first_refund_month
FROM fact_trip f
JOIN stg_trips r
    ON r.pickup_ts = f.pickup_ts AND r.dropoff_ts = f.dropoff_ts
    AND r.pu_location_id = f.pu_zone_id AND r.do_location_id = f.do_zone_id
    AND r.vendor_id IS NOT DISTINCT FROM f.vendor_id
    AND -r.fare_amount = f.fare_amount
    AND -r.total_amount IS NOT DISTINCT FROM f.total_amount
WHERE r.fare_amount < 0
GROUP BY ALL
