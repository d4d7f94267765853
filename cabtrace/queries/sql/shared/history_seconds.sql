-- One row per second that an archived trip is under way.
SELECT trip_id, vendorid, d, fare_amount, tip_amount, unnest(range(pickup, dropoff)) AS second
FROM timed_history
WHERE d > 0
