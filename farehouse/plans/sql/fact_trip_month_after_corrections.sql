-- The fact table as if all four files had been loaded before the corrections.
-- uses: fact_trip_merge_new_month, counting_corrections, corrected_trips
SELECT * FROM fact_trip_merge_new_month ANTI JOIN counting_corrections USING (trip_sk)
UNION ALL
SELECT * FROM corrected_trips
