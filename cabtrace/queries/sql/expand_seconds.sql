SELECT trip_id, d AS duration_seconds, unnest(range(greatest(d, 1))) AS seq
FROM timed_trips
WHERE d IS NOT NULL
