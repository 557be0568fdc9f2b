-- Totals against the sum of their charges, in cents, per month and vendor.
-- uses: described_trips
WITH gaps AS (
    SELECT
        pickup_month, vendor_id,
        [
            total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge
        ] AS amounts,
        CASE WHEN total_amount IS NOT NULL AND list_max([abs(a) FOR a IN amounts]) <= 1e9
            THEN list_sum([round(a * 100) FOR a IN amounts])
        END AS gap
    FROM described_trips
)
SELECT
    pickup_month, vendor_id,
    count() AS trip_count,
    count() - count(gap) AS unchecked,
    count() FILTER (gap > 0) AS overcharged,
    count() FILTER (gap < 0) AS undercharged,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM gaps
GROUP BY ALL
