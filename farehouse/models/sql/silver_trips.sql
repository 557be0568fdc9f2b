-- The latest delivery of every valid trip between known zones.
-- uses: latest_trips
SELECT * EXCLUDE (trip_sk, zone_fault) FROM latest_trips WHERE zone_fault IS NULL
