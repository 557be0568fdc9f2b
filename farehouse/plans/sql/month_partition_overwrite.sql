-- Silver outside April 2024, and the April file's own trips within it.
-- uses: silver_trips, monthly_survivors
SELECT * FROM silver_trips WHERE date_trunc('month', pickup_date) <> DATE '2024-04-01'
UNION ALL
SELECT * EXCLUDE (trip_sk, zone_fault)
FROM monthly_survivors
WHERE source_month = '2024-04' AND zone_fault IS NULL
    AND date_trunc('month', pickup_date) = DATE '2024-04-01'
