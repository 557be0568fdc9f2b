-- Whether both zones of each quarantined trip were listed by the time of its pickup.
-- uses: latest_trips
WITH listed AS (
    SELECT locationid, TIMESTAMP '-infinity' AS since FROM zone_lookup
    UNION ALL SELECT locationid, effective_at FROM zone_revisions
)
SELECT
    trip_sk,
    if(
        EXISTS (FROM listed WHERE locationid = pu_location_id AND since <= pickup_ts)
        AND EXISTS (FROM listed WHERE locationid = do_location_id AND since <= pickup_ts),
        'released',
        'held'
    ) AS status,
    pickup_ts, pu_location_id, do_location_id, total_amount
FROM latest_trips
WHERE zone_fault IS NOT NULL
