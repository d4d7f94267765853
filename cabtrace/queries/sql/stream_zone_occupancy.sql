SELECT to_timestamp("timestamp" // 60000 * 60) AS minute_start, locationid,
       count(*) AS messages, count(*) / 60 AS taxis, count(DISTINCT vendor_id) AS vendors
FROM valid_messages LEFT JOIN zones_of_valid_messages USING (lat, lon)
GROUP BY 1, 2
