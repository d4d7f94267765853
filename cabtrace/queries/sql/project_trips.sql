SELECT trip_id, vendorid, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, day_of_week, d AS duration_seconds,
       pulocationid, dolocationid, fare_amount, tip_amount, fare_amount + tip_amount AS total_profit
FROM timed_trips
