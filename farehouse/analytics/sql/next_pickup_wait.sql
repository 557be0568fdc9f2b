-- The wait from each dropoff to the same vendor's next pickup in that zone.
-- uses: fact_trip
WITH waits AS (
    SELECT
        ended.do_zone_id,
        hour(ended.dropoff_ts)::INTEGER AS dropoff_hour,
        epoch(begun.pickup_ts - ended.dropoff_ts) AS wait
    FROM fact_trip ended
    ASOF LEFT JOIN fact_trip begun
        ON begun.vendor_id = ended.vendor_id AND begun.pu_zone_id = ended.do_zone_id
        AND ended.dropoff_ts < begun.pickup_ts
)
SELECT
    do_zone_id, dropoff_hour,
    count() AS dropoffs,
    count() FILTER (wait <= 3600) AS followed,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
