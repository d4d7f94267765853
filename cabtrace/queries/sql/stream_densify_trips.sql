SELECT trip_id, count(*) AS pings, count(*) FILTER (has_line) AS located,
       to_timestamp(min(second)) AS first_ping, to_timestamp(max(second)) AS last_ping
FROM trip_seconds
GROUP BY 1
