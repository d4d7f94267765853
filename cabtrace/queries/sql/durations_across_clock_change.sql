-- A wall-clock time is read with the offset of the day before unless only the later offset fits.
WITH ends AS (
    SELECT trip_id, d, unnest(['pickup', 'dropoff']) AS side, unnest([pickup, dropoff]) AS wall
    FROM timed_history
    WHERE d IS NOT NULL
), readings AS (
    SELECT *,
           [2 * wall + shift - epoch(timezone('America/Toronto', to_timestamp(wall + shift)))::BIGINT
            FOR shift IN [-86400, 86400]] AS instants,
           [at_second FOR at_second IN instants
            IF epoch(timezone('America/Toronto', to_timestamp(at_second))) = wall] AS fitting,
           coalesce(list_min(fitting), instants[1]) AS instant
    FROM ends
)
SELECT trip_id,
       max(instant) FILTER (side = 'pickup') AS pickup_epoch,
       max(instant) FILTER (side = 'dropoff') AS dropoff_epoch,
       dropoff_epoch - pickup_epoch AS duration_seconds,
       d AS wall_seconds,
       bool_or(len(fitting) = 0) AS in_skipped_hour
FROM readings
GROUP BY trip_id, d
