-- Streaming the monthly files ends with the rows of the batch build.
-- uses: fact_trip
SELECT * FROM fact_trip
