SELECT trip_id, day_of_week FROM timed_trips
