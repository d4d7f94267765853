WITH launched AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(launched_at))) AS start, count(*) AS launches
    FROM export_runs
    WHERE launched_at IS NOT NULL
    GROUP BY 1
)
SELECT to_timestamp(epoch(start)) AS minute_start, launches, count(p.second) AS messages,
       min(epoch_us(start) + p.second * 1000000::BIGINT + p.microsecond) AS first_event_us,
       max(epoch_us(start) + p.second * 1000000::BIGINT + p.microsecond) AS last_event_us
FROM launched
LEFT JOIN pings p
       ON p.day_of_week = dayofweek(start) + 1 AND p.hour = hour(start) AND p.minute = minute(start)
GROUP BY 1, 2
