-- The monthly file's moving trips with the centres of both zones.
SELECT t.*, p.lon AS pu_lon, p.lat AS pu_lat, q.lon AS do_lon, q.lat AS do_lat
FROM timed_trips t
JOIN centres p ON p.locationid = t.pulocationid
JOIN centres q ON q.locationid = t.dolocationid
WHERE d > 0
