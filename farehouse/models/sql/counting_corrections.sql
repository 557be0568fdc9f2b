-- Each correction that counts, once: every void, and every upsert that is fit for silver.
-- uses: judged_deliveries
SELECT DISTINCT * REPLACE (strftime(ingested_at, '%Y-%m') AS source_month)
FROM judged_deliveries
WHERE change_type = 'void' OR (change_type = 'upsert' AND fault IS NULL AND zone_fault IS NULL)
