-- Each valid trip of the loaded files as its latest file has it, whatever its zones.
-- uses: monthly_survivors, loaded_months
SELECT *
FROM monthly_survivors
WHERE source_month IN (FROM loaded_months)
QUALIFY source_month = max(source_month) OVER (PARTITION BY trip_sk)
