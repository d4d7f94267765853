WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM zones WHERE locationid = pulocationid) AS pu_features,
           (SELECT count(*) FROM zones WHERE locationid = dolocationid) AS do_features
    FROM timed_trips
)
SELECT trip_id,
       CASE WHEN d IS NULL THEN 'missing_time'
            WHEN pu_features = 0 THEN 'unknown_pickup_zone'
            WHEN do_features = 0 THEN 'unknown_dropoff_zone'
            WHEN d < 0 THEN 'negative_duration'
            WHEN d = 0 THEN 'zero_duration'
            WHEN d > 21600 THEN 'too_long'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') != '2025-05' THEN 'outside_month'
            WHEN trip_id NOT IN (
                SELECT first_id
                FROM (SELECT * EXCLUDE (trip_id), min(trip_id) AS first_id FROM trips GROUP BY ALL)
            ) THEN 'repeated'
            ELSE 'ok' END AS status,
       pu_features * do_features AS zone_matches,
       zone_matches * CASE WHEN d > 0 THEN d WHEN d <= 0 THEN 1 ELSE 0 END AS expected_pings
FROM counted
