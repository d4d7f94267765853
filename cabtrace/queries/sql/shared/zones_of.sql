-- For each position in {points} that has one, the first feature around it, by casting a ray east.
WITH banded AS (
    SELECT e.*, s.west, s.east,
           unnest(generate_series(floor(least(y0, y1) * 2048)::BIGINT,
                                  floor(greatest(y0, y1) * 2048)::BIGINT)) AS band
    FROM zone_edges e JOIN shapes s USING (feature_id)
    WHERE e.locationid IS NOT NULL
), around AS (
    SELECT lat, lon, locationid, feature_id, polygon, ring
    FROM (SELECT DISTINCT lat, lon FROM {points})
    JOIN banded ON band = TRY_CAST(floor(lat * 2048) AS BIGINT)
    WHERE lon BETWEEN west AND east
      AND (y0 <= lat) != (y1 <= lat)
      AND lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT lat, lon, locationid, feature_id
FROM around
GROUP BY lat, lon, locationid, feature_id, polygon
HAVING max(ring) = 1
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY locationid, feature_id) = 1
