SELECT floor(lon * 1024)::INTEGER AS cell_x, floor(lat * 1024)::INTEGER AS cell_y,
       "timestamp" AS last_ms, vendor_id, lat, lon, total_profit,
       count(*) OVER (PARTITION BY cell_x, cell_y) AS messages
FROM valid_messages
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY cell_x, cell_y ORDER BY "timestamp" DESC, partition_id DESC, message_offset DESC) = 1
