-- Each staged row's outcome in cleaning, counted per file.
-- uses: judged_deliveries
WITH outcomes AS (
    SELECT
        source_month, total_amount,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY trip_sk, fault ORDER BY source_month DESC) > 1
                THEN 'duplicate'
            WHEN zone_fault IS NOT NULL THEN 'bad_zone'
            ELSE 'kept'
        END AS outcome
    FROM judged_deliveries
    WHERE source_month <= '2024-03'
)
SELECT source_month, outcome, count() AS row_count, sum(total_amount) AS amount
FROM outcomes
GROUP BY ALL
