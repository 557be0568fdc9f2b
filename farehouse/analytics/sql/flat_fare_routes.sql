-- The fares that most trips of a route pay, however far they went.
-- uses: fact_trip
SELECT
    pu_zone_id,
    do_zone_id,
    sum(count()) OVER (PARTITION BY pu_zone_id, do_zone_id)::BIGINT AS route_trips,
    count() AS flat_trips,
    fare_amount AS flat_fare,
    stddev_pop(trip_distance) AS distance_spread
FROM fact_trip
WHERE trip_distance > 0 AND trip_distance <= 100 AND isfinite(fare_amount)
GROUP BY pu_zone_id, do_zone_id, fare_amount
QUALIFY flat_trips > route_trips / 2 AND flat_trips >= 5 AND distance_spread >= 0.5
