WITH sightings AS (
    SELECT DISTINCT floor("timestamp" / 1000)::BIGINT AS epoch_second, lat, lon FROM valid_positions
)
SELECT floor(epoch_second / 60)::BIGINT * 60000 AS minute_ms, count(*) AS sightings,
       count(*) FILTER (is_crowded) AS crowded, crowded / count(*) AS crowded_share
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM sightings b
        WHERE b.epoch_second = a.epoch_second AND (b.lat != a.lat OR b.lon != a.lon)
          AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 50
    ) AS is_crowded
    FROM sightings a
)
GROUP BY 1
