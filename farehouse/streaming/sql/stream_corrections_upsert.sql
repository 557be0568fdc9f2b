-- Streaming the corrections ends with the rows of the batch merge.
-- uses: fact_trip_merge_corrections
SELECT * FROM fact_trip_merge_corrections
