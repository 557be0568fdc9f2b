-- The size of each of the ten models.
-- uses: stg_trips, silver_trips, fact_trip, dim_zone, dim_date
-- uses: daily_metrics, top_od_pairs_monthly, tip_rate_borough_hour, card_vs_cash_share
SELECT model, layer, materialization, row_count, trips_covered::BIGINT AS trips_covered
FROM (
    SELECT 'stg_trips', 'staging', 'view', count(), count() FROM stg_trips
    UNION ALL SELECT 'stg_zones', 'staging', 'view', count(), NULL FROM zone_lookup
    UNION ALL SELECT 'silver_trips', 'silver', 'table', count(), count() FROM silver_trips
    UNION ALL SELECT 'fact_trip', 'marts', 'incremental', count(), count() FROM fact_trip
    UNION ALL SELECT 'dim_zone', 'marts', 'table', count(), NULL FROM dim_zone
    UNION ALL SELECT 'dim_date', 'marts', 'table', count(), NULL FROM dim_date
    UNION ALL SELECT 'daily_metrics', 'marts', 'table', count(), coalesce(sum(trip_count), 0)
        FROM daily_metrics
    UNION ALL SELECT 'top_od_pairs_monthly', 'marts', 'table', count(), coalesce(sum(trip_count), 0)
        FROM top_od_pairs_monthly
    UNION ALL
    SELECT 'tip_rate_borough_hour', 'marts', 'table', count(), coalesce(sum(trip_count), 0)
        FROM tip_rate_borough_hour
    UNION ALL SELECT 'card_vs_cash_share', 'marts', 'table', count(), coalesce(sum(trip_count), 0)
        FROM card_vs_cash_share
) AS models(model, layer, materialization, row_count, trips_covered)
