SELECT *, arrivals - departures AS net,
       sum(arrivals - departures) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS running_net
FROM (
    SELECT locationid, date_trunc('hour', happened) AS hour_start,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
    FROM (
        SELECT unnest([pulocationid, dolocationid]) AS locationid,
               unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS happened,
               unnest([true, false]) AS departs
        FROM known_history
        WHERE d IS NOT NULL
    )
    GROUP BY 1, 2
)
