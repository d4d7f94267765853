WITH live AS (
    SELECT make_timestamp("timestamp" // 300000 * 300000000) AS start, locationid, count(*) AS observed
    FROM valid_messages JOIN zones_of_valid_messages USING (lat, lon)
    GROUP BY 1, 2
), usual AS (
    SELECT day_of_week, hour, locationid, count(*) / 12 AS per_window
    FROM pings JOIN zones_of_pings USING (lat, lon)
    GROUP BY 1, 2, 3
)
SELECT to_timestamp(epoch(start)) AS window_start, live.locationid, observed,
       coalesce(per_window, 0) AS baseline, observed / per_window AS ratio
FROM live
LEFT JOIN usual
       ON usual.locationid = live.locationid AND day_of_week = dayofweek(start) + 1 AND hour = hour(start)
WHERE observed >= 30 AND observed >= 2 * coalesce(per_window, 0)
