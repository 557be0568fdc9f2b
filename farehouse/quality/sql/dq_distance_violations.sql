-- The staged rows with an implausible distance.
-- uses: stg_trips
SELECT * FROM stg_trips WHERE trip_distance NOT BETWEEN 0 AND 100 OR isnan(trip_distance)
