-- Monthly trips and revenue by the borough that the pickup zone was in at pickup.
-- uses: described_trips, dim_zone_history
SELECT
    pickup_month,
    version.borough AS pickup_borough,
    count() AS trip_count,
    sum(total_amount) AS revenue,
    count() FILTER (version.borough IS DISTINCT FROM trip.pickup_borough) AS moved_trips
FROM described_trips trip
ASOF JOIN dim_zone_history version
    ON zone_id = pu_zone_id AND pickup_ts >= ifnull(valid_from, TIMESTAMP '-infinity')
GROUP BY pickup_month, version.borough
