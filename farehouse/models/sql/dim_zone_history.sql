-- Each version of each zone with its period.
WITH states AS (
    SELECT * FROM zone_lookup
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id)
    FROM zone_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, effective_at)
),
versions AS (
    SELECT *
    FROM states
    QUALIFY [borough, zone_name, service_zone] IS DISTINCT FROM
        lag([borough, zone_name, service_zone])
            OVER (PARTITION BY locationid ORDER BY effective_at NULLS FIRST)
)
SELECT
    locationid AS zone_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    borough, zone_name AS zone, service_zone,
    effective_at AS valid_from,
    lead(effective_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY locationid ORDER BY effective_at NULLS FIRST)
