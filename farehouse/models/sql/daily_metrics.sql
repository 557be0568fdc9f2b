-- Trips, revenue and mean fare per mile by pickup date.
-- uses: fact_trip
SELECT
    pickup_date,
    count() AS trip_count,
    sum(total_amount).round(2) AS revenue,
    mean(fare_amount / nullif(trip_distance, 0)).round(4) AS avg_fare_per_mile
FROM fact_trip
GROUP BY ALL
