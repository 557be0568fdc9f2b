-- Each zone's trips by hour on weekdays and weekends.
-- uses: fact_trip, dim_zone, dim_date
WITH days AS (SELECT *, count() OVER (PARTITION BY is_weekend) AS like_days FROM dim_date)
SELECT
    pu_zone_id, borough, zone, is_weekend, pickup_hour,
    count() AS trip_count,
    count() / like_days AS trips_per_day,
    avg(passenger_count) AS avg_passengers,
    row_number() OVER (PARTITION BY pu_zone_id, is_weekend ORDER BY count() DESC, pickup_hour) = 1
        AS is_peak
FROM fact_trip
JOIN dim_zone ON zone_id = pu_zone_id
JOIN days ON date_day = pickup_date
GROUP BY pu_zone_id, borough, zone, is_weekend, pickup_hour, like_days
