SELECT locationid, count(*) AS taxi_seconds, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (locationid NOT IN (pulocationid, dolocationid)) AS through_seconds,
       count(DISTINCT trip_id) FILTER (locationid NOT IN (pulocationid, dolocationid)) AS through_trips
FROM route_points JOIN zones_of_route_points USING (lat, lon)
GROUP BY 1
