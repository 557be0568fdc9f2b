-- The feed's distinct valid trips per zone in one-hour windows that start every quarter hour.
-- uses: stream_feed_to_silver
SELECT
    pu_location_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count() AS trip_count
FROM (
    SELECT
        pu_location_id,
        time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM stream_feed_to_silver
)
GROUP BY ALL
