SELECT z.feature_id, z.locationid,
       (SELECT count(*) FROM zones WHERE locationid = z.locationid) AS features_with_id,
       (SELECT count(*) FROM trip_history WHERE pulocationid = z.locationid) AS pickups,
       (SELECT count(*) FROM trip_history WHERE dolocationid = z.locationid) AS dropoffs,
       s.area IS NOT NULL AS has_shape, s.area, s.polygons, s.holes,
       s.area / ((east - west) * (north - south)) AS box_fill
FROM zones z LEFT JOIN shapes s USING (feature_id)
