WITH marked AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER (
        PARTITION BY vendor_id, fare_amount, tip_amount ORDER BY "timestamp") > 30000, true) AS opens
    FROM valid_messages
)
SELECT vendor_id, fare_amount, tip_amount, min("timestamp") AS start_ms, max("timestamp") AS end_ms,
       count(*) AS messages, fare_amount + tip_amount AS total_profit
FROM (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY vendor_id, fare_amount, tip_amount ORDER BY "timestamp") AS session
    FROM marked
)
GROUP BY vendor_id, fare_amount, tip_amount, session
