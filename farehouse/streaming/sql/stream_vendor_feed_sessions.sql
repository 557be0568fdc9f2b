-- Each vendor's runs of deliveries with no gap above 30 minutes.
WITH instants AS (
    SELECT
        vendorid AS vendor_id, received_at,
        count() AS deliveries,
        epoch(received_at - lag(received_at) OVER (PARTITION BY vendorid ORDER BY received_at))
            AS gap
    FROM trip_feed
    GROUP BY vendorid, received_at
),
numbered AS (
    SELECT
        *,
        count() FILTER (gap > 1800) OVER (PARTITION BY vendor_id ORDER BY received_at) AS session
    FROM instants
)
SELECT
    vendor_id,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    sum(deliveries)::BIGINT AS deliveries
FROM numbered
GROUP BY vendor_id, session
