-- The features whose outlines minus holes have an area, with their bounding boxes.
SELECT feature_id, locationid,
       sum(if(ring = 1, ring_area, -ring_area)) AS area,
       count(*) FILTER (ring = 1)::INTEGER AS polygons,
       count(*) FILTER (ring > 1)::INTEGER AS holes,
       min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north
FROM (
    SELECT feature_id, locationid, polygon, ring,
           abs(fsum((x1 - x0) * (y0 - base + y1 - base))) / 2 AS ring_area,
           min(x0) AS west, min(y0) AS south, max(x0) AS east, max(y0) AS north
    FROM (SELECT *, min(y0) OVER (PARTITION BY feature_id) AS base FROM zone_edges)
    GROUP BY ALL
)
GROUP BY ALL
HAVING area > 1e-10
