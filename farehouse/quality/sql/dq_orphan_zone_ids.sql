-- The zone ids in use that the lookup lacks.
-- uses: stg_trips
SELECT
    zone_role, location_id,
    count() AS row_count,
    min(pickup_ts) AS first_pickup_ts,
    max(pickup_ts) AS last_pickup_ts
FROM (
    SELECT 'pickup' AS zone_role, pu_location_id AS location_id, pickup_ts FROM stg_trips
    UNION ALL SELECT 'dropoff', do_location_id, pickup_ts FROM stg_trips
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY ALL
