SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at, sum(under_way)::BIGINT AS taxi_seconds
FROM (
    SELECT make_timestamp(second * 1000000) AS moment, count(*) AS under_way
    FROM history_seconds
    GROUP BY 1
)
GROUP BY 1
