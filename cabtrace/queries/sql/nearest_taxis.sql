WITH distances AS (
    SELECT snapshot_ms, locationid, t.lat, t.lon,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(t.lat - c.lat) / 2) ^ 2
               + cos(radians(c.lat)) * cos(radians(t.lat)) * sin(radians(t.lon - c.lon) / 2) ^ 2))) AS metres
    FROM (
        SELECT DISTINCT floor("timestamp" / 1000)::BIGINT * 1000 AS snapshot_ms, lat, lon
        FROM valid_positions
    ) t
    JOIN centres c ON abs(t.lat - c.lat) < 0.03
    WHERE snapshot_ms % 300000 = 0
)
SELECT snapshot_ms, locationid,
       row_number() OVER (PARTITION BY snapshot_ms, locationid ORDER BY metres, lat, lon)::INTEGER AS rank,
       lat, lon, metres
FROM distances
WHERE metres <= 3000
QUALIFY rank <= 3
