-- The routes with at least one in 500 of all trips.
-- uses: fact_trip
SELECT
    pu_zone_id, do_zone_id,
    count() AS estimated_trips,
    sum(count()) OVER ()::BIGINT AS total_trips
FROM fact_trip
GROUP BY pu_zone_id, do_zone_id
QUALIFY estimated_trips * 500 >= total_trips
