SELECT to_timestamp(("timestamp" // 60000 - age) * 60) AS window_start,
       floor(lon * 256)::INTEGER AS cell_x, floor(lat * 256)::INTEGER AS cell_y,
       count(*) AS messages, max(total_profit) AS max_profit
FROM (SELECT *, unnest(range(5)) AS age FROM valid_messages)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2, 3
