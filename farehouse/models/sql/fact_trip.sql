-- The silver trips under their surrogate keys.
-- uses: latest_trips
SELECT * EXCLUDE (zone_fault) RENAME (pu_location_id AS pu_zone_id, do_location_id AS do_zone_id)
FROM latest_trips
WHERE zone_fault IS NULL
