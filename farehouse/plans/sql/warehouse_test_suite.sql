-- The failures of each of the 21 declared tests.
-- uses: silver_trips, fact_trip, dim_zone, dim_date, dq_distance_violations, dq_duration_violations
WITH counted AS (
    SELECT 'silver_trips' AS model, 'not_null' AS test_name, count() - count(COLUMNS([
        'pickup_ts', 'dropoff_ts', 'pickup_date', 'pu_location_id', 'do_location_id',
        'trip_distance', 'fare_amount'
    ]))
    FROM silver_trips
    UNION ALL BY NAME
    SELECT 'dim_zone' AS model, 'not_null' AS test_name, count() - count(zone_id) AS zone_id
    FROM dim_zone
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, 'not_null' AS test_name, count() - count(date_day) AS date_day
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_trip' AS model, 'not_null' AS test_name,
        count() - count(COLUMNS(['trip_sk', 'pickup_date']))
    FROM fact_trip
    UNION ALL BY NAME
    SELECT 'dim_zone' AS model, 'unique' AS test_name, count(zone_id) AS zone_id
    FROM (SELECT zone_id FROM dim_zone GROUP BY ALL HAVING count() > 1)
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, 'unique' AS test_name, count(date_day) AS date_day
    FROM (SELECT date_day FROM dim_date GROUP BY ALL HAVING count() > 1)
    UNION ALL BY NAME
    SELECT 'fact_trip' AS model, 'unique' AS test_name, count(trip_sk) AS trip_sk
    FROM (SELECT trip_sk FROM fact_trip GROUP BY ALL HAVING count() > 1)
    UNION ALL BY NAME
    SELECT 'silver_trips' AS model, 'relationships' AS test_name,
        count() FILTER (pu_location_id NOT IN (SELECT zone_id FROM dim_zone)) AS pu_location_id,
        count() FILTER (do_location_id NOT IN (SELECT zone_id FROM dim_zone)) AS do_location_id
    FROM silver_trips
    UNION ALL BY NAME
    SELECT 'fact_trip' AS model, 'relationships' AS test_name,
        count() FILTER (pu_zone_id NOT IN (SELECT zone_id FROM dim_zone)) AS pu_zone_id,
        count() FILTER (do_zone_id NOT IN (SELECT zone_id FROM dim_zone)) AS do_zone_id
    FROM fact_trip
    UNION ALL BY NAME
    SELECT 'silver_trips' AS model, 'accepted_values' AS test_name,
        count(DISTINCT payment_type) FILTER (payment_type NOT BETWEEN 1 AND 6) AS payment_type
    FROM silver_trips
    UNION ALL BY NAME
    SELECT 'stg_trips' AS model, 'range' AS test_name,
        (SELECT count() FROM dq_distance_violations) AS trip_distance,
        (SELECT count() FROM dq_duration_violations) AS trip_duration_min
)
SELECT model, test_name, column_name, failures, failures = 0 AS passed
FROM counted UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (model, test_name))))
