-- The fact table as if February's file had never come.
-- months: 2024-01, 2024-03
-- uses: fact_trip
SELECT * FROM fact_trip
