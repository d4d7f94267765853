SELECT make_timestamp(pickup * 1000000)::DATE AS pickup_date,
       count(DISTINCT trip_id) AS trips,
       count(*) AS pings,
       count(*) FILTER (clock::DATE > make_timestamp(pickup * 1000000)::DATE) AS pings_after_midnight,
       to_timestamp(min(second)) AS first_ping,
       to_timestamp(max(second)) AS last_ping
FROM trip_seconds
GROUP BY 1
