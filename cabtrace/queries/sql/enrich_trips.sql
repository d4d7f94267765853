SELECT trip_id, p.feature_id AS pu_feature_id, q.feature_id AS do_feature_id, vendorid,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       day_of_week, d AS duration_seconds, pulocationid, dolocationid,
       fare_amount, tip_amount, fare_amount + tip_amount AS total_profit,
       p.borough AS pu_borough, p.zone AS pu_zone, q.borough AS do_borough, q.zone AS do_zone
FROM timed_history
JOIN zones p ON p.locationid = pulocationid
JOIN zones q ON q.locationid = dolocationid
