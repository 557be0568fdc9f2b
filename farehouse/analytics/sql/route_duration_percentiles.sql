-- Nearest-rank percentiles per route, read off the sorted values.
-- uses: fact_trip
WITH routes AS (
    SELECT
        pu_zone_id, do_zone_id,
        count() AS n,
        list_sort(list(trip_duration_min)) AS durations,
        list_sort(list(trip_distance)) AS distances
    FROM fact_trip
    GROUP BY ALL
)
SELECT
    pu_zone_id, do_zone_id,
    n AS trip_count,
    durations[ceil(50 * n / 100)::BIGINT] AS p50_duration_min,
    durations[ceil(90 * n / 100)::BIGINT] AS p90_duration_min,
    durations[ceil(99 * n / 100)::BIGINT] AS p99_duration_min,
    distances[ceil(50 * n / 100)::BIGINT] AS p50_distance
FROM routes
