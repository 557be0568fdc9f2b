-- Nearest-rank percentiles of the seconds from dropoff to a message's first arrival.
WITH messages AS (
    SELECT
        message_id, vendorid AS vendor_id, tpep_dropoff_datetime AS sent, min(received_at) AS came
    FROM trip_feed
    WHERE tpep_dropoff_datetime IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT
        came::DATE AS received_date,
        vendor_id,
        count() AS messages,
        list_sort(list(epoch(date_trunc('second', came) - date_trunc('second', sent))::BIGINT)) AS s
    FROM messages
    GROUP BY ALL
)
SELECT
    received_date, vendor_id, messages,
    s[ceil(50 * messages / 100)::BIGINT] AS p50_seconds,
    s[ceil(95 * messages / 100)::BIGINT] AS p95_seconds,
    s[ceil(99 * messages / 100)::BIGINT] AS p99_seconds,
    s[-1] AS max_seconds
FROM days
