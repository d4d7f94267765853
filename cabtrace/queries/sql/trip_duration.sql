SELECT trip_id, d AS duration_seconds FROM timed_trips
