WITH centred AS (
    SELECT trip_id, pulocationid, dolocationid, d AS duration_seconds,
           quantile_disc(d, 0.5) OVER route AS median_seconds, count(*) OVER route AS route_trips
    FROM timed_history
    WHERE d > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT trip_id, pulocationid, dolocationid, duration_seconds, median_seconds,
       quantile_disc(abs(duration_seconds - median_seconds), 0.5)
           OVER (PARTITION BY pulocationid, dolocationid) AS mad_seconds,
       route_trips
FROM centred
QUALIFY route_trips >= 5 AND abs(duration_seconds - median_seconds) > greatest(60, 6 * mad_seconds)
