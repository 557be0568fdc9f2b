-- The trips of a full rebuild that the high-water-mark load lacks or holds with other values.
-- uses: fact_trip, fact_trip_merge_new_month, fact_trip_incremental, high_water_mark
SELECT
    trip_sk,
    if(trip_sk IN (SELECT trip_sk FROM fact_trip), 'changed', 'new') AS kind,
    pickup_date,
    (FROM high_water_mark) AS mark_date,
    ((FROM high_water_mark) - pickup_date)::INTEGER AS days_behind,
    total_amount
FROM (
    SELECT * EXCLUDE (source_month) FROM fact_trip_merge_new_month
    EXCEPT SELECT * EXCLUDE (source_month) FROM fact_trip_incremental
)
