-- The rows and nulls of every column of every source.
WITH filled AS (
    SELECT 'trips_2024_01' AS source_name, count() AS row_count, count(COLUMNS(*))
    FROM trips_2024_01
    UNION ALL BY NAME
    SELECT 'trips_2024_02' AS source_name, count() AS row_count, count(COLUMNS(*))
    FROM trips_2024_02
    UNION ALL BY NAME
    SELECT 'trips_2024_03' AS source_name, count() AS row_count, count(COLUMNS(*))
    FROM trips_2024_03
    UNION ALL BY NAME
    SELECT 'trips_2024_04' AS source_name, count() AS row_count, count(COLUMNS(*))
    FROM trips_2024_04
    UNION ALL BY NAME
    SELECT 'zone_lookup' AS source_name, count() AS row_count, count(COLUMNS(*))
    FROM zone_lookup
)
SELECT source_name, column_name, row_count, row_count - not_null AS null_count
FROM filled UNPIVOT (not_null FOR column_name IN (COLUMNS(* EXCLUDE (source_name, row_count))))
