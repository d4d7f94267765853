WITH tagged AS (
    SELECT tpep_pickup_datetime, 'history' AS kind FROM trip_history
    UNION ALL
    SELECT tpep_pickup_datetime, 'file' FROM trips
    UNION ALL
    SELECT tpep_pickup_datetime, 'new'
    FROM (SELECT * EXCLUDE (trip_id) FROM trips EXCEPT SELECT * EXCLUDE (trip_id) FROM trip_history)
)
SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS month,
       count(*) FILTER (kind = 'history') AS rows_before,
       count(*) FILTER (kind = 'new') AS inserted,
       count(*) FILTER (kind = 'file') - inserted AS skipped,
       rows_before + inserted AS rows_after
FROM tagged
GROUP BY 1
