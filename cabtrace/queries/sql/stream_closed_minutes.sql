-- The topic is read as one batch, so no message is late and only the newest minutes stay open.
WITH plausible AS (SELECT * FROM valid_messages WHERE "timestamp" * 1000 <= epoch_us(sent_at))
SELECT to_timestamp("timestamp" // 60000 * 60) AS minute_start, vendor_id,
       count(*) AS messages, count(*) / 60 AS taxis
FROM plausible
WHERE "timestamp" // 60000 * 60000 + 60000 <= (SELECT max("timestamp") FROM plausible) - 300000
GROUP BY 1, 2
