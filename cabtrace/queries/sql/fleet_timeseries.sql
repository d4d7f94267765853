WITH minutes AS (
    SELECT minute_ms, count("timestamp") AS positions
    FROM range(epoch_ms(TIMESTAMP '2025-06-01'), epoch_ms(TIMESTAMP '2025-06-09'), 60000) week (minute_ms)
    LEFT JOIN gps_positions ON "timestamp" // 60000 * 60000 = minute_ms
    GROUP BY 1
)
SELECT minute_ms, positions, positions / 60 AS taxis,
       sum(positions) OVER (ORDER BY minute_ms ROWS 14 PRECEDING) / 900 AS taxis_15min,
       positions - lag(positions, 1440) OVER (ORDER BY minute_ms) AS change_from_yesterday
FROM minutes
QUALIFY minute_ms >= epoch_ms(TIMESTAMP '2025-06-02')
