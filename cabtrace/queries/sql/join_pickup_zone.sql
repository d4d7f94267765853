SELECT pulocationid, trip_id, feature_id AS pu_feature_id, borough AS pu_borough, zone AS pu_zone
FROM trips JOIN zones ON locationid = pulocationid
