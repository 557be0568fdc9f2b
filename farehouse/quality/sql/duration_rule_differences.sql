-- Minute marks against elapsed minutes, per file.
-- uses: judged_deliveries
WITH timed AS (
    SELECT
        source_month,
        trip_duration_min AS marks,
        epoch(date_trunc('second', dropoff_ts) - date_trunc('second', pickup_ts)) / 60 AS elapsed
    FROM judged_deliveries
    WHERE source_month <= '2024-03' AND dropoff_ts >= pickup_ts
)
SELECT
    source_month,
    CASE WHEN marks > 300 THEN 'neither' WHEN elapsed > 300 THEN 'marks_only' ELSE 'both' END
        AS kept_by,
    count() AS row_count,
    sum(marks)::BIGINT AS marks_minutes,
    sum(elapsed) AS elapsed_minutes,
    count() FILTER (marks > elapsed) AS longer_by_marks
FROM timed
GROUP BY ALL
