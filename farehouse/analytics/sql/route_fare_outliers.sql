-- The trips charged more than twice their route's median.
-- uses: fact_trip
SELECT
    trip_sk, pu_zone_id, do_zone_id, trip_distance, fare_amount,
    count() OVER route AS route_trips,
    quantile_disc(fare_amount, 0.5) OVER route AS median_fare,
    fare_amount / median_fare AS fare_ratio
FROM fact_trip
WHERE isfinite(fare_amount)
WINDOW route AS (PARTITION BY pu_zone_id, do_zone_id)
QUALIFY route_trips >= 5 AND fare_amount > 2 * median_fare
