-- Monthly trips, revenue and duration between boroughs.
-- uses: described_trips
SELECT
    pickup_month, pickup_borough, dropoff_borough,
    count() AS trip_count,
    sum(total_amount) AS revenue,
    avg(trip_duration_min) AS avg_duration_min,
    count() / sum(count()) OVER (PARTITION BY pickup_month, pickup_borough) AS origin_share
FROM described_trips
GROUP BY pickup_month, pickup_borough, dropoff_borough
