-- Each date's figures over January's trips outside April 2024 and April's own trips within it.
-- uses: silver_trips_single_month, stg_trips_new_month
WITH april AS (
    SELECT DISTINCT ON (
        vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount, total_amount
    ) *, pickup_ts::DATE AS pickup_date
    FROM stg_trips_new_month
    WHERE source_month = '2024-04' AND pickup_ts >= '2024-04-01' AND pickup_ts < '2024-05-01'
        AND fare_amount > 0 AND trip_distance >= 0 AND dropoff_ts >= pickup_ts
        AND epoch(date_trunc('second', dropoff_ts) - date_trunc('second', pickup_ts)) <= 300 * 60
        AND pu_location_id IN (SELECT locationid FROM zone_lookup)
        AND do_location_id IN (SELECT locationid FROM zone_lookup)
    ORDER BY trip_distance DESC, tip_amount DESC, payment_type DESC
),
stored AS (
    SELECT * FROM silver_trips_single_month
    WHERE date_trunc('month', pickup_date) <> DATE '2024-04-01'
    UNION ALL BY NAME SELECT * FROM april
)
SELECT
    pickup_date,
    count() AS silver_count,
    count() AS trip_count,
    sum(total_amount).round(2) AS revenue,
    mean(fare_amount / nullif(trip_distance, 0)).round(4) AS avg_fare_per_mile,
    CASE WHEN bool_or(bool_or(payment_type IN (1, 2))) OVER its_month
        THEN (sum(count()) OVER its_month)::BIGINT END AS month_trip_count
FROM stored
GROUP BY pickup_date
WINDOW its_month AS (PARTITION BY date_trunc('month', pickup_date))
