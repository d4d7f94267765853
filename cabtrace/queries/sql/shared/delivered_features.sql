-- The features of every complete FeatureCollection among the zone files.
WITH listed AS (
    SELECT file_id, received_at, generate_subscripts(features, 1)::INTEGER AS feature_no,
           unnest(features) AS feature
    FROM (
        SELECT *, CASE WHEN json_valid(content) THEN
                      CASE WHEN (content ->> '$.type') = 'FeatureCollection'
                           THEN json_extract(content, '$.features[*]') END
                  END AS features
        FROM zone_files
    )
)
SELECT file_id, received_at, feature_no,
       CASE WHEN json_type(feature, '$.properties.LocationID') IN ('BIGINT', 'UBIGINT')
              OR regexp_full_match(feature ->> '$.properties.LocationID', '[0-9]+')
            THEN TRY_CAST(feature ->> '$.properties.LocationID' AS INTEGER) END AS locationid,
       CASE WHEN json_type(feature, '$.properties.borough') = 'VARCHAR'
            THEN feature ->> '$.properties.borough' END AS borough,
       CASE WHEN json_type(feature, '$.properties.zone') = 'VARCHAR'
            THEN feature ->> '$.properties.zone' END AS zone,
       CASE feature ->> '$.geometry.type'
           WHEN 'MultiPolygon' THEN TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           WHEN 'Polygon' THEN [TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
       END AS shape
FROM listed
