-- Weighted and median card tip rates by borough and hour.
-- uses: described_trips
SELECT
    pickup_borough, pickup_hour,
    count() AS card_trips,
    count() FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount) / sum(fare_amount) * 100 AS weighted_tip_pct,
    median(tip_amount / fare_amount * 100) AS median_tip_pct
FROM described_trips
WHERE payment_type = 1 AND isfinite(tip_amount) AND isfinite(fare_amount)
GROUP BY ALL
