-- Each export's header, number of records, and first and last key.
-- uses: daily_metrics, top_od_pairs_monthly, tip_rate_borough_hour, card_vs_cash_share
-- uses: dim_zone, dim_date_named
SELECT
    export_name, header_line,
    ifnull(len(keys), 0) AS row_count,
    nullif(keys[1], '') AS first_field,
    nullif(keys[-1], '') AS last_field
FROM (
    SELECT 'daily_metrics', 'pickup_date,trip_count,revenue,avg_fare_per_mile',
        list(pickup_date::VARCHAR ORDER BY pickup_date)
    FROM daily_metrics
    UNION ALL
    SELECT 'top_od_pairs_monthly',
        'pickup_month,pu_zone_id,do_zone_id,trip_count,revenue,rank_in_month',
        list(pickup_month ORDER BY pickup_month)
    FROM top_od_pairs_monthly
    UNION ALL
    SELECT 'tip_rate_borough_hour', 'pickup_borough,pickup_hour,trip_count,tip_rate_pct',
        list(pickup_borough ORDER BY pickup_borough NULLS LAST)
    FROM tip_rate_borough_hour
    UNION ALL
    SELECT 'card_vs_cash_share',
        'pickup_month,payment_type,payment_label,trip_count,month_trip_count,share_pct',
        list(pickup_month ORDER BY pickup_month)
    FROM card_vs_cash_share
    UNION ALL
    SELECT 'dim_zone', 'zone_id,borough,zone,service_zone', list(zone_id::VARCHAR ORDER BY zone_id)
    FROM dim_zone
    UNION ALL
    SELECT 'dim_date_named',
        'date_day,year_num,month_num,day_num,day_of_week_num,day_name,is_weekend',
        list(date_day::VARCHAR ORDER BY date_day)
    FROM dim_date_named
) AS exports(export_name, header_line, keys)
