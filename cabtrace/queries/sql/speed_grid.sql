SELECT floor(lon * 256)::INTEGER AS cell_x, floor(lat * 256)::INTEGER AS cell_y,
       hour(make_timestamp(epoch_second * 1000000))::INTEGER AS hour,
       count(*) AS moves, count(*) FILTER (kmh > 150) AS too_fast,
       avg(kmh) FILTER (kmh <= 150) AS mean_kmh, max(kmh) FILTER (kmh <= 150) AS max_kmh
FROM (
    SELECT *, 3.6 * 2 * 6371000 * asin(sqrt(least(1, sin(radians(next_lat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(next_lat)) * sin(radians(next_lon - lon) / 2) ^ 2))) AS kmh
    FROM ping_moves
)
GROUP BY 1, 2, 3
