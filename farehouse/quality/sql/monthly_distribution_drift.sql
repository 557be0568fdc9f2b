-- The total variation distance of five features between consecutive files.
-- uses: stg_trips_new_month
WITH features AS (
    SELECT
        source_month[6:]::INTEGER AS month_no,
        vendor_id::VARCHAR AS vendor_id,
        payment_type::VARCHAR AS payment_type,
        if(passenger_count = 0, 0, passenger_count)::VARCHAR AS passenger_count,
        pu_location_id::VARCHAR AS pu_location_id,
        hour(pickup_ts)::VARCHAR AS pickup_hour
    FROM stg_trips_new_month
),
shares AS (
    SELECT
        month_no, feature, value,
        count() / sum(count()) OVER (PARTITION BY month_no, feature) AS share
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE month_no)))
    GROUP BY month_no, feature, value
),
paired AS (
    SELECT month_no, feature, value, sum(now) AS now, sum(earlier) AS earlier
    FROM (
        SELECT month_no, feature, value, share AS now, 0 AS earlier FROM shares
        UNION ALL SELECT month_no + 1, feature, value, 0, share FROM shares
    )
    GROUP BY ALL
),
lines AS (
    SELECT
        range AS month_no,
        unnest(['vendor_id', 'payment_type', 'passenger_count', 'pu_location_id', 'pickup_hour'])
            AS feature
    FROM range(2, 5)
)
SELECT
    '2024-0' || month_no AS source_month,
    feature,
    if(sum(now) > 0 AND sum(earlier) > 0, sum(abs(now - earlier)) / 2, NULL) AS drift,
    count() FILTER (earlier = 0) AS new_values,
    count() FILTER (now = 0) AS lost_values
FROM lines LEFT JOIN paired USING (month_no, feature)
GROUP BY ALL
