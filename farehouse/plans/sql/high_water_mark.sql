-- The greatest pickup date after the first load.
-- uses: fact_trip
SELECT ifnull(max(pickup_date), DATE '1900-01-01') AS mark_date FROM fact_trip
