-- The valid trips with an unknown zone.
-- uses: latest_trips
SELECT * EXCLUDE (trip_sk) RENAME (zone_fault AS reason)
FROM latest_trips
WHERE zone_fault IS NOT NULL
