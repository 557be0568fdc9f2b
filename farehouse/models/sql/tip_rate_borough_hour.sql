-- The mean tip rate by pickup borough and hour.
-- uses: described_trips
SELECT
    pickup_borough, pickup_hour,
    count() AS trip_count,
    mean(tip_amount / fare_amount * 100).round(2) AS tip_rate_pct
FROM described_trips
GROUP BY ALL
