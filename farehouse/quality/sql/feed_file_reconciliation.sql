-- April's feed against April's file, per pickup date and vendor.
-- uses: judged_deliveries
WITH sides AS (
    SELECT
        trip_sk, pickup_date, vendor_id, origin,
        count(DISTINCT origin) OVER (
            PARTITION BY
                trip_sk, passenger_count, trip_distance, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, payment_type
        ) = 2 AS on_both
    FROM judged_deliveries
    WHERE origin = 'feed' OR source_month = '2024-04'
),
trips AS (
    SELECT
        pickup_date, vendor_id,
        CASE
            WHEN min(origin) = max(origin) THEN min(origin)
            WHEN bool_or(on_both) THEN 'agreeing'
            ELSE 'conflicting'
        END AS outcome
    FROM sides
    GROUP BY trip_sk, pickup_date, vendor_id
)
SELECT
    pickup_date, vendor_id,
    count() FILTER (outcome = 'feed') AS feed_only,
    count() FILTER (outcome = 'file') AS file_only,
    count() FILTER (outcome = 'agreeing') AS agreeing,
    count() FILTER (outcome = 'conflicting') AS conflicting
FROM trips
GROUP BY ALL
