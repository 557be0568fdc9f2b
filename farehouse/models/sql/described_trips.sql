-- The fact rows with their month and the boroughs of both ends.
-- uses: fact_trip
SELECT
    f.*,
    left(pickup_date::VARCHAR, 7) AS pickup_month,
    (SELECT borough FROM zone_lookup WHERE locationid = pu_zone_id) AS pickup_borough,
    (SELECT borough FROM zone_lookup WHERE locationid = do_zone_id) AS dropoff_borough
FROM fact_trip f
