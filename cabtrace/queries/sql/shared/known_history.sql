-- The archived trips with both zone ids on the map.
SELECT *
FROM timed_history
WHERE pulocationid IN (SELECT locationid FROM zones)
  AND dolocationid IN (SELECT locationid FROM zones)
