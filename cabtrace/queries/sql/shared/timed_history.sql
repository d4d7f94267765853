-- The archive with both times as whole epoch seconds and the duration between them.
SELECT *, dropoff - pickup AS d
FROM (
    SELECT *,
           epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS pickup,
           epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT AS dropoff,
           (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS day_of_week
    FROM trip_history
)
