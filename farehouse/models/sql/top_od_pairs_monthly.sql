-- Each month's ten busiest routes.
-- uses: ranked_routes
SELECT * FROM ranked_routes WHERE rank_in_month <= 10
