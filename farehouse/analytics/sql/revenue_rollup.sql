-- Trips and revenue by zone, borough, month and in all.
-- uses: described_trips
SELECT
    ['zone', 'borough', 'month', 'total']
        [1 + bit_count(grouping(pickup_month, pickup_borough, pu_zone_id))] AS rollup_level,
    pickup_month, pickup_borough, pu_zone_id,
    count() AS trip_count,
    count(DISTINCT pickup_date) AS active_days,
    sum(total_amount) AS revenue
FROM described_trips
GROUP BY ROLLUP (pickup_month, pickup_borough, pu_zone_id)
HAVING count() > 0
