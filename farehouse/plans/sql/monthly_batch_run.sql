-- The daily metrics of January's single-month silver trips.
-- uses: silver_trips_single_month
SELECT
    pickup_date,
    count() AS trip_count,
    sum(total_amount).round(2) AS revenue,
    mean(fare_amount / nullif(trip_distance, 0)).round(4) AS avg_fare_per_mile
FROM silver_trips_single_month
GROUP BY ALL
