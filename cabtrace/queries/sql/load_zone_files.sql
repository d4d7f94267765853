SELECT file_id, feature_no, locationid, borough, zone,
       len(shape)::INTEGER AS polygons,
       len(flatten(shape))::INTEGER AS rings,
       len(points)::INTEGER AS vertices,
       list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
       list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat
FROM (SELECT *, flatten(flatten(shape)) AS points FROM delivered_features)
