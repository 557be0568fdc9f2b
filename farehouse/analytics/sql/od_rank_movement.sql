-- Each month's top routes with their rank in the month before.
-- uses: ranked_routes
SELECT
    now.pickup_month, now.rank_in_month, now.pu_zone_id, now.do_zone_id, now.trip_count,
    earlier.rank_in_month AS previous_rank,
    ifnull(earlier.trip_count, 0) AS previous_trip_count,
    earlier.rank_in_month - now.rank_in_month AS places_gained
FROM ranked_routes now
LEFT JOIN ranked_routes earlier
    ON earlier.pu_zone_id = now.pu_zone_id AND earlier.do_zone_id = now.do_zone_id
    AND (earlier.pickup_month || '-01')::DATE + INTERVAL 1 MONTH = (now.pickup_month || '-01')::DATE
WHERE now.rank_in_month <= 10
