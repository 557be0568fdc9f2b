-- All rows of the loaded monthly files.
-- uses: stg_trips_new_month, loaded_months
SELECT * EXCLUDE (store_and_fwd_flag, airport_fee)
FROM stg_trips_new_month
WHERE source_month IN (FROM loaded_months)
