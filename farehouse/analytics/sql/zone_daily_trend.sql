-- Each zone's daily trips against its earlier days.
-- uses: fact_trip
WITH days AS (
    SELECT pu_zone_id, pickup_date, count() AS trips, sum(total_amount) AS revenue
    FROM fact_trip
    GROUP BY ALL
)
SELECT
    today.pu_zone_id, today.pickup_date,
    today.trips AS trip_count,
    sum(past.trips) FILTER (today.pickup_date - past.pickup_date < 7) / 7 AS avg_trips_7d,
    ifnull(max(past.trips) FILTER (today.pickup_date - past.pickup_date = 7), 0)
        AS trips_week_before,
    sum(past.revenue) FILTER (past.pickup_date >= date_trunc('month', today.pickup_date))
        AS revenue_month_to_date
FROM days today
JOIN days past ON past.pu_zone_id = today.pu_zone_id AND past.pickup_date <= today.pickup_date
GROUP BY ALL
