-- Every edge of every ring. Ring 1 of a polygon is its outline.
SELECT feature_id, locationid, polygon, ring,
       unnest(points)[1] AS x0, unnest(points)[2] AS y0,
       unnest(points[2:] || points[:1])[1] AS x1, unnest(points[2:] || points[:1])[2] AS y1
FROM (
    SELECT feature_id, locationid, polygon,
           generate_subscripts(rings, 1) AS ring, unnest(rings) AS points
    FROM (
        SELECT feature_id, locationid,
               generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings
        FROM zone_polygons
    )
)
