-- The feed's distinct valid trips and their revenue per date and borough.
-- uses: stream_feed_to_silver
SELECT pickup_date, borough AS pickup_borough, count() AS trip_count, sum(total_amount) AS revenue
FROM stream_feed_to_silver
JOIN zone_lookup ON locationid = pu_location_id
GROUP BY ALL
