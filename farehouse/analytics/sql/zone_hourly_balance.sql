-- Dropoffs against pickups per zone and hour.
-- uses: fact_trip
WITH events AS (
    SELECT pu_zone_id AS zone_id, date_trunc('hour', pickup_ts) AS hour_start, -1 AS cabs
    FROM fact_trip
    UNION ALL SELECT do_zone_id, date_trunc('hour', dropoff_ts), 1 FROM fact_trip
)
SELECT
    zone_id, hour_start,
    count() FILTER (cabs < 0) AS pickups,
    count() FILTER (cabs > 0) AS dropoffs,
    sum(cabs)::BIGINT AS net_inflow,
    sum(sum(cabs)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS net_inflow_today
FROM events
GROUP BY zone_id, hour_start
