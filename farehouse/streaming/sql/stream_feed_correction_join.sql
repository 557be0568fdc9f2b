-- Each delivery with each correction of its trip in the seven days after it.
-- uses: judged_deliveries
SELECT DISTINCT
    message.message_id, message.received_at, correction.correction_id, correction.change_type,
    (epoch_us(correction.ingested_at) - epoch_us(message.received_at)) // 1000000 AS delay_seconds
FROM judged_deliveries message
JOIN judged_deliveries correction USING (trip_sk)
WHERE message.origin = 'feed' AND correction.origin = 'correction'
    AND correction.ingested_at BETWEEN message.received_at AND message.received_at + INTERVAL 7 DAY
