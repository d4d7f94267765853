SELECT to_timestamp("timestamp" // 60000 * 60) AS minute_start, vendor_id,
       count(*) AS messages, count(*) / 60 AS taxis,
       list_max(map_values(histogram("timestamp" // 1000)))::BIGINT AS peak_taxis,
       avg(fare_amount) FILTER (fare_amount > 0) AS mean_fare
FROM valid_messages
GROUP BY 1, 2
