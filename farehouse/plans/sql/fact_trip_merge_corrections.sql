-- The uncorrected trips, and what the corrections leave of the others.
-- uses: fact_trip, counting_corrections, corrected_trips
SELECT * FROM fact_trip ANTI JOIN counting_corrections USING (trip_sk)
UNION ALL
SELECT * FROM corrected_trips
