-- The zone dimension.
SELECT * RENAME (locationid AS zone_id, zone_name AS zone) FROM zone_lookup
