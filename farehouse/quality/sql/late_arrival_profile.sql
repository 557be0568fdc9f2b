-- The clean trips of each pickup month by the file that first delivered them.
-- uses: monthly_survivors
WITH trips AS (
    SELECT trip_sk, pickup_date, total_amount, min(source_month) AS first_source_month
    FROM monthly_survivors
    WHERE zone_fault IS NULL
    GROUP BY ALL
),
arrivals AS (
    SELECT
        left(pickup_date::VARCHAR, 7) AS pickup_month,
        first_source_month,
        date_diff('month', pickup_date, (first_source_month || '-01')::DATE)::INTEGER
            AS months_late,
        count() AS trip_count,
        sum(total_amount) AS revenue
    FROM trips
    GROUP BY ALL
)
SELECT
    a.*,
    (
        SELECT sum(trip_count) FILTER (months_late <= a.months_late) / sum(trip_count)
        FROM arrivals WHERE pickup_month = a.pickup_month
    ) AS share_known
FROM arrivals a
