-- The daily metrics before and after all corrections.
-- uses: daily_metrics, counting_corrections, fact_trip_merge_corrections
WITH restated AS (
    SELECT
        pickup_date,
        count() AS trip_count,
        sum(total_amount).round(2) AS revenue,
        mean(fare_amount / nullif(trip_distance, 0)).round(4) AS avg_fare_per_mile
    FROM fact_trip_merge_corrections
    GROUP BY ALL
)
SELECT
    pickup_date,
    (pickup_date IN (SELECT c.pickup_date FROM counting_corrections c)) IS TRUE AS touched,
    ifnull(earlier.trip_count, 0) AS trip_count_before,
    earlier.revenue AS revenue_before,
    ifnull(restated.trip_count, 0) AS trip_count,
    restated.revenue,
    restated.avg_fare_per_mile
FROM daily_metrics earlier FULL JOIN restated USING (pickup_date)
