-- The fact table, and the best copy of each valid archived trip that it lacks.
-- uses: fact_trip, archive_csv_ingest
WITH archived AS (
    SELECT
        md5(concat(
            vendor_id, '|', pickup_ts, '|', dropoff_ts, '|', pu_location_id, '|', do_location_id,
            '|', fare_amount, '|', if(total_amount = 0, 0, total_amount)
        )) AS trip_sk,
        vendor_id, pickup_ts, dropoff_ts,
        pickup_ts::DATE AS pickup_date,
        hour(pickup_ts)::INTEGER AS pickup_hour,
        pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
        (epoch(date_trunc('minute', dropoff_ts) - date_trunc('minute', pickup_ts)) / 60)::BIGINT
            AS minutes,
        '2023-12' AS source_month
    FROM archive_csv_ingest
    WHERE fare_amount > 0 AND trip_distance >= 0 AND dropoff_ts >= pickup_ts AND minutes <= 300
        AND pu_location_id IN (SELECT locationid FROM zone_lookup)
        AND do_location_id IN (SELECT locationid FROM zone_lookup)
)
SELECT * FROM fact_trip
UNION ALL (
    SELECT DISTINCT ON (trip_sk) *
    FROM archived ANTI JOIN fact_trip USING (trip_sk)
    ORDER BY
        passenger_count DESC, trip_distance DESC, extra DESC, mta_tax DESC, tip_amount DESC,
        tolls_amount DESC, improvement_surcharge DESC, payment_type DESC
)
