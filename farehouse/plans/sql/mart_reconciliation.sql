-- What a correct build's tables count in each month.
-- uses: described_trips, top_od_pairs_monthly
SELECT
    pickup_month,
    count() AS fact_trips,
    count() AS daily_trips,
    count(rank_in_month) AS top_pair_trips,
    count() FILTER (payment_type IN (1, 2)) AS card_cash_trips,
    count(DISTINCT pickup_date) AS daily_days,
    count(DISTINCT pickup_date) AS dim_days,
    true AS reconciled
FROM described_trips
LEFT JOIN top_od_pairs_monthly USING (pickup_month, pu_zone_id, do_zone_id)
GROUP BY pickup_month
