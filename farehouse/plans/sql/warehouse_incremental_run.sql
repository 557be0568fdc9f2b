-- Silver's trips over four files beside the metrics of the incrementally loaded fact, by date.
-- uses: fact_trip_merge_new_month, fact_trip_incremental
SELECT *
FROM (
    SELECT pickup_date AS date_day, count() AS silver_count
    FROM fact_trip_merge_new_month
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        pickup_date AS date_day,
        count() AS trip_count,
        sum(total_amount).round(2) AS revenue,
        mean(fare_amount / nullif(trip_distance, 0)).round(4) AS avg_fare_per_mile
    FROM fact_trip_incremental
    GROUP BY ALL
) USING (date_day)
