WITH late AS (
    SELECT max("timestamp") OVER (PARTITION BY partition_id ORDER BY message_offset) - "timestamp" AS ms
    FROM valid_messages
    WHERE "timestamp" * 1000 <= epoch_us(sent_at)
)
SELECT *, too_late / nullif(messages, 0) AS lost_share
FROM (
    SELECT allowance_seconds,
           (SELECT count(*) FROM late) AS messages,
           (SELECT count(*) FROM late WHERE ms > allowance_seconds * 1000) AS too_late
    FROM (SELECT unnest([0, 5, 30, 60, 120, 300, 3600]) AS allowance_seconds)
)
