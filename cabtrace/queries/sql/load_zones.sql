SELECT feature_id, locationid, borough, zone, polygons AS geometry FROM zone_polygons
