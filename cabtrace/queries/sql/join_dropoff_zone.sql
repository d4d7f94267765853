SELECT dolocationid, trip_id, feature_id AS do_feature_id, borough AS do_borough, zone AS do_zone
FROM trips JOIN zones ON locationid = dolocationid
