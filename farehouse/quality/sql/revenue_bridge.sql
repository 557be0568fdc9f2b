-- Each month's trips and revenue before and after the corrections and the refunds.
-- uses: fact_trip, fact_trip_merge_corrections, stg_trips
WITH refunded AS (
    SELECT f.*
    FROM fact_trip_merge_corrections f
    SEMI JOIN stg_trips r
        ON r.pickup_ts = f.pickup_ts AND r.dropoff_ts = f.dropoff_ts
        AND r.pu_location_id = f.pu_zone_id AND r.do_location_id = f.do_zone_id
        AND r.vendor_id IS NOT DISTINCT FROM f.vendor_id
        AND r.fare_amount < 0 AND -r.fare_amount = f.fare_amount
        AND -r.total_amount IS NOT DISTINCT FROM f.total_amount
),
steps AS (
    SELECT 'reported' AS step, * FROM fact_trip
    UNION ALL
    SELECT 'withdrawn', * FROM fact_trip ANTI JOIN fact_trip_merge_corrections USING (trip_sk)
    UNION ALL
    SELECT 'added', * FROM fact_trip_merge_corrections ANTI JOIN fact_trip USING (trip_sk)
    UNION ALL
    SELECT 'refunded', * FROM refunded
    UNION ALL
    SELECT 'net', * FROM fact_trip_merge_corrections ANTI JOIN refunded USING (trip_sk)
)
SELECT
    left(pickup_date::VARCHAR, 7) AS pickup_month,
    count() FILTER (step = 'reported') AS reported_trips,
    coalesce(sum(total_amount) FILTER (step = 'reported'), 0) AS reported_revenue,
    count() FILTER (step = 'withdrawn') AS withdrawn_trips,
    coalesce(sum(total_amount) FILTER (step = 'withdrawn'), 0) AS withdrawn_revenue,
    count() FILTER (step = 'added') AS added_trips,
    coalesce(sum(total_amount) FILTER (step = 'added'), 0) AS added_revenue,
    count() FILTER (step = 'refunded') AS refunded_trips,
    coalesce(sum(total_amount) FILTER (step = 'refunded'), 0) AS refunded_revenue,
    count() FILTER (step = 'net') AS net_trips,
    coalesce(sum(total_amount) FILTER (step = 'net'), 0) AS net_revenue
FROM steps
GROUP BY ALL
