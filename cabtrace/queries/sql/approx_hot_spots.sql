SELECT floor("timestamp" / 3600000)::BIGINT * 3600000 AS hour_ms,
       floor(lon * 1024)::INTEGER AS cell_x, floor(lat * 1024)::INTEGER AS cell_y,
       count(*) AS positions, (SELECT count(*) FROM valid_positions) AS total
FROM valid_positions
GROUP BY 1, 2, 3
HAVING count(*) * 2000 >= (SELECT count(*) FROM valid_positions)
