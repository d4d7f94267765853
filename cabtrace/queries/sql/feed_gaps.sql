SELECT *, resumed_ms - last_seen_ms AS gap_ms,
       (floor(resumed_ms / 60000) - floor(last_seen_ms / 60000) - 1)::BIGINT AS missing_minutes
FROM (
    SELECT lag("timestamp") OVER (ORDER BY "timestamp") AS last_seen_ms, "timestamp" AS resumed_ms
    FROM gps_positions
)
WHERE gap_ms > 60000
