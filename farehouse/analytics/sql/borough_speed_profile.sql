-- Summed miles over summed hours of the trips with a believable speed.
-- uses: described_trips
WITH moving AS (
    SELECT
        *,
        epoch(dropoff_ts - pickup_ts) / 3600 AS hours,
        sum(trip_distance) OVER borough / sum(hours) OVER borough AS usual_speed
    FROM described_trips
    WHERE trip_distance > 0 AND trip_distance <= hours * 80
    WINDOW borough AS (PARTITION BY pickup_borough)
)
SELECT
    pickup_borough,
    isodow(pickup_date) > 5 AS is_weekend,
    pickup_hour,
    count() AS trip_count,
    sum(trip_distance) / sum(hours) AS speed_mph,
    sum(trip_distance) / sum(hours) / min(usual_speed) AS relative_speed
FROM moving
GROUP BY ALL
