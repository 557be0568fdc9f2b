-- The 20 trips with the least keys in each month and pickup zone.
-- uses: described_trips
SELECT
    trip_sk, pickup_month, pu_zone_id, total_amount,
    count() OVER (PARTITION BY pickup_month, pu_zone_id) AS stratum_trips,
    stratum_trips / least(stratum_trips, 20) AS sample_weight
FROM described_trips
QUALIFY row_number() OVER (PARTITION BY pickup_month, pu_zone_id ORDER BY trip_sk) <= 20
