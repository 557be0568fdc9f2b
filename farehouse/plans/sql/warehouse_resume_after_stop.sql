-- The fact table's trips by pickup date and file.
-- uses: fact_trip
SELECT
    pickup_date, source_month,
    count() AS trip_count,
    count(DISTINCT trip_sk) AS distinct_keys,
    sum(total_amount) AS revenue
FROM fact_trip
GROUP BY ALL
