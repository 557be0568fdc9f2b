-- The staged rows with an implausible duration.
-- uses: stg_trips
SELECT *
FROM stg_trips
WHERE epoch(date_trunc('minute', dropoff_ts) - date_trunc('minute', pickup_ts)) / 60
    NOT BETWEEN 0 AND 300
