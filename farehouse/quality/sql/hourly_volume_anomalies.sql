-- Each hour of the first quarter against the median of its weekday and hour.
-- uses: fact_trip
WITH hours AS (
    SELECT range AS hour_start, count(trip_sk) AS trip_count
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)
    LEFT JOIN fact_trip ON date_trunc('hour', pickup_ts) = range
    GROUP BY ALL
),
centred AS (
    SELECT *, quantile_disc(trip_count, 0.5) OVER peers AS usual_count
    FROM hours
    WINDOW peers AS (PARTITION BY dayofweek(hour_start), hour(hour_start))
)
SELECT
    *,
    quantile_disc(abs(trip_count - usual_count), 0.5)
        OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual_deviation,
    CASE
        WHEN abs(trip_count - usual_count) <= 5 * greatest(usual_deviation, 1) THEN 'normal'
        WHEN trip_count > usual_count THEN 'high'
        ELSE 'low'
    END AS flag
FROM centred
