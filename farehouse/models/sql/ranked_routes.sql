-- Every route of every month with its rank.
-- uses: described_trips
SELECT
    pickup_month, pu_zone_id, do_zone_id,
    count() AS trip_count,
    sum(total_amount).round(2) AS revenue,
    rank() OVER (
        PARTITION BY pickup_month
        ORDER BY trip_count DESC, revenue DESC NULLS LAST, pu_zone_id, do_zone_id
    )::INTEGER AS rank_in_month
FROM described_trips
GROUP BY pickup_month, pu_zone_id, do_zone_id
