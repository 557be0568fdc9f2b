-- The first load's trips before the mark, and the four files' trips from the mark on.
-- uses: fact_trip, fact_trip_merge_new_month, high_water_mark
SELECT * FROM fact_trip WHERE pickup_date < (FROM high_water_mark)
UNION ALL
SELECT * FROM fact_trip_merge_new_month WHERE pickup_date >= (FROM high_water_mark)
