SELECT day_of_week, hour, count(*) AS pings,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS located,
       count(DISTINCT minute) AS minutes, count(DISTINCT vendor_id) AS vendors,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       sum(microsecond)::BIGINT AS microsecond_sum
FROM pings
GROUP BY 1, 2
