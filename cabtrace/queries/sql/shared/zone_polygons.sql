-- Every feature with its Polygon or MultiPolygon as a list of polygons.
SELECT *,
       CASE WHEN json_valid(geometry) THEN
           CASE geometry ->> '$.type'
               WHEN 'MultiPolygon' THEN TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][][])
               WHEN 'Polygon' THEN [TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][])]
           END
       END AS polygons
FROM zones
