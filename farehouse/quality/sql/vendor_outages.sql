-- The runs of hours without a row from a vendor in which at least 20 were to be expected.
-- uses: stg_trips_new_month
WITH trips AS (
    SELECT vendor_id, date_trunc('hour', pickup_ts) AS hour_start
    FROM stg_trips_new_month
    WHERE pickup_ts >= '2024-01-01' AND pickup_ts < '2024-05-01' AND vendor_id IS NOT NULL
),
marks AS (
    SELECT DISTINCT
        vendor_id,
        unnest([hour_start, TIMESTAMP '2023-12-31 23:00:00', TIMESTAMP '2024-05-01']) AS hour_start
    FROM trips
),
silences AS (
    SELECT
        vendor_id,
        hour_start + INTERVAL 1 HOUR AS silent_from,
        lead(hour_start) OVER (PARTITION BY vendor_id ORDER BY hour_start) AS silent_until
    FROM marks
)
SELECT * FROM (
    SELECT
        s.*,
        date_diff('hour', silent_from, silent_until) AS silent_hours,
        sum(n) FILTER (hour_start >= silent_from AND hour_start < silent_until)::BIGINT
            AS other_trips,
        sum(n) FILTER (t.vendor_id = s.vendor_id) / sum(n) FILTER (
            t.vendor_id <> s.vendor_id AND (hour_start < silent_from OR hour_start >= silent_until)
        ) * other_trips AS expected_trips
    FROM silences s
    JOIN (SELECT *, count() AS n FROM trips GROUP BY ALL) t ON silent_from < silent_until
    GROUP BY s.vendor_id, silent_from, silent_until
)
WHERE expected_trips >= 20
