-- Each date's peak, found by counting the trips under way at every instant at which one starts.
-- uses: fact_trip
WITH dated AS (
    SELECT
        pickup_ts,
        dropoff_ts,
        unnest(list_distinct([pickup_date, dropoff_ts::DATE])) AS service_date
    FROM fact_trip
),
spans AS (
    SELECT service_date, greatest(pickup_ts, service_date::TIMESTAMP) AS since, dropoff_ts
    FROM dated
    WHERE since < dropoff_ts
),
levels AS (
    SELECT instant.service_date, instant.since, instant.starts, count() AS under_way
    FROM (SELECT service_date, since, count() AS starts FROM spans GROUP BY ALL) instant
    JOIN spans trip
        ON trip.service_date = instant.service_date
        AND trip.since <= instant.since AND instant.since < trip.dropoff_ts
    GROUP BY ALL
)
SELECT
    service_date,
    sum(starts)::BIGINT AS active_trips,
    max(under_way) AS peak_trips,
    first(since ORDER BY under_way DESC, since) AS peak_at
FROM levels
GROUP BY ALL
