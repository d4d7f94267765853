SELECT to_timestamp(ms // 3600000 * 3600) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS located,
       min(ms) AS first_ms, max(ms) AS last_ms, round(fsum(total_profit), 2) AS profit_sum
FROM (
    SELECT *, event_us // 1000 + (day_of_week - 6) * 86400000::BIGINT AS ms
    FROM moved_pings
    WHERE day_of_week BETWEEN 1 AND 7
)
GROUP BY 1
