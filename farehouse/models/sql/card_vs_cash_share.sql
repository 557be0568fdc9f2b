-- Card and cash trips as percentages of all of a month's trips.
-- uses: described_trips
SELECT
    pickup_month, payment_type,
    if(payment_type = 1, 'card', 'cash') AS payment_label,
    count() AS trip_count,
    sum(count()) OVER (PARTITION BY pickup_month)::BIGINT AS month_trip_count,
    round(trip_count / month_trip_count * 100, 2) AS share_pct
FROM described_trips
GROUP BY pickup_month, payment_type
QUALIFY payment_type IN (1, 2)
