SELECT trip_id, pu_feature_id, do_feature_id, seq, day_of_week,
       hour(clock)::INTEGER AS hour, minute(clock)::INTEGER AS minute, second(clock)::INTEGER AS second
FROM trip_seconds
