SELECT floor("timestamp" / 86400000)::BIGINT * 86400000 AS day_ms, zoom,
       floor((lon + 180) / 360 * 2 ^ zoom)::INTEGER AS tile_x,
       floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ^ zoom)::INTEGER AS tile_y,
       count(*) AS positions
FROM (SELECT *, unnest(range(10, 17))::INTEGER AS zoom FROM gps_positions)
WHERE lon >= -180 AND lon < 180 AND lat BETWEEN -85 AND 85
GROUP BY ALL
