-- The fact table over all four files.
-- uses: monthly_survivors
SELECT * EXCLUDE (zone_fault) RENAME (pu_location_id AS pu_zone_id, do_location_id AS do_zone_id)
FROM monthly_survivors
WHERE zone_fault IS NULL
QUALIFY source_month = max(source_month) OVER (PARTITION BY trip_sk)
