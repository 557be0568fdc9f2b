-- Nulls, distinct values and range of each trip column per file.
-- uses: stg_trips_new_month
WITH cells AS (
    SELECT source_month, column_name, whole
    FROM stg_trips_new_month UNPIVOT INCLUDE NULLS (
        whole FOR column_name IN (vendor_id, pu_location_id, do_location_id, payment_type)
    )
    UNION ALL BY NAME
    SELECT source_month, column_name, measure
    FROM stg_trips_new_month UNPIVOT INCLUDE NULLS (
        measure FOR column_name IN (
            passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount
        )
    )
    UNION ALL BY NAME
    SELECT source_month, column_name, moment
    FROM stg_trips_new_month
    UNPIVOT INCLUDE NULLS (moment FOR column_name IN (pickup_ts, dropoff_ts))
)
SELECT
    source_month, column_name,
    count() AS row_count,
    count() - count(whole) - count(measure) - count(moment) AS null_count,
    count(DISTINCT whole) + count(DISTINCT measure) + count(DISTINCT moment) AS distinct_count,
    coalesce(min(whole)::DOUBLE, min(measure) FILTER (isfinite(measure))) AS min_value,
    coalesce(max(whole)::DOUBLE, max(measure) FILTER (isfinite(measure))) AS max_value,
    min(moment) AS min_ts,
    max(moment) AS max_ts
FROM cells
GROUP BY ALL
