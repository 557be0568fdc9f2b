-- Every version of every corrected trip with its period.
-- uses: fact_trip, counting_corrections
WITH versions AS (
    SELECT 'original' AS change_type, *
    FROM fact_trip SEMI JOIN counting_corrections USING (trip_sk)
    UNION ALL BY NAME SELECT * FROM counting_corrections
)
SELECT
    trip_sk,
    (row_number() OVER in_time)::INTEGER AS version_no,
    change_type, correction_id,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to,
    valid_to IS NULL AND change_type <> 'void' AS is_current,
    if(change_type = 'void', NULL, passenger_count) AS passenger_count,
    if(change_type = 'void', NULL, trip_distance) AS trip_distance,
    if(change_type = 'void', NULL, tip_amount) AS tip_amount,
    if(change_type = 'void', NULL, payment_type) AS payment_type,
    note
FROM versions
WINDOW in_time AS (PARTITION BY trip_sk ORDER BY ingested_at NULLS FIRST, correction_id)
