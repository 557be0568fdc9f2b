-- The seven staging checks on January, and the first to fail.
-- uses: stg_trips_single_month
WITH counts AS (
    SELECT [
        count() - count(pickup_ts),
        count() - count(dropoff_ts),
        count() - count(pu_location_id),
        count() - count(do_location_id),
        count() FILTER (payment_type NOT BETWEEN 1 AND 6),
        count() FILTER (trip_duration_min NOT BETWEEN 0 AND 300),
        count() FILTER (trip_distance NOT BETWEEN 0 AND 100)
    ] AS failed
    FROM stg_trips_single_month
),
checks AS (
    SELECT *, (SELECT failed FROM counts)[check_no] AS failed_rows
    FROM (VALUES
        (1, 'not_null', 'pickup_ts'),
        (2, 'not_null', 'dropoff_ts'),
        (3, 'not_null', 'pu_location_id'),
        (4, 'not_null', 'do_location_id'),
        (5, 'accepted_values', 'payment_type'),
        (6, 'range', 'trip_duration_min'),
        (7, 'range', 'trip_distance')
    ) AS declared(check_no, check_name, column_name)
)
SELECT *, failed_rows > 0 AND failed_rows = sum(failed_rows) OVER (ORDER BY check_no) AS stops_run
FROM checks
