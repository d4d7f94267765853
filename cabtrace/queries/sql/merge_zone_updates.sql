SELECT locationid, feature_id AS feature_no, NULL::BIGINT AS source_file_id, borough, zone,
       'kept' AS action
FROM zones z
WHERE locationid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM delivered_features f WHERE f.locationid = z.locationid)
UNION ALL
SELECT locationid, feature_no, file_id, borough, zone,
       if(EXISTS (SELECT 1 FROM zones z WHERE z.locationid = f.locationid), 'replaced', 'added')
FROM delivered_features f
WHERE locationid IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM delivered_features later
      WHERE later.locationid = f.locationid
        AND (later.received_at, later.file_id) > (f.received_at, f.file_id))
