SELECT trip_id, pu_feature_id, do_feature_id, seq, to_timestamp(second) AS "timestamp" FROM trip_seconds
