-- The four marts and the date dimension over all four files.
-- months: 2024-01, 2024-02, 2024-03, 2024-04
-- uses: daily_metrics, top_od_pairs_monthly, tip_rate_borough_hour, card_vs_cash_share, dim_date
SELECT 'daily_metrics' AS model, * FROM daily_metrics
UNION ALL BY NAME SELECT 'top_od_pairs_monthly' AS model, * FROM top_od_pairs_monthly
UNION ALL BY NAME SELECT 'tip_rate_borough_hour' AS model, * FROM tip_rate_borough_hour
UNION ALL BY NAME SELECT 'card_vs_cash_share' AS model, * FROM card_vs_cash_share
UNION ALL BY NAME SELECT 'dim_date' AS model, * FROM dim_date
