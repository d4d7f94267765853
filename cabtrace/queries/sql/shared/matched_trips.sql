-- Each trip of the monthly file with a feature at both ends, and how many pings it gives.
SELECT t.*, p.feature_id AS pu_feature_id, q.feature_id AS do_feature_id,
       p.feature_id IN (SELECT feature_id FROM shapes)
           AND q.feature_id IN (SELECT feature_id FROM shapes) AS has_line,
       CASE WHEN d > 0 THEN d WHEN d <= 0 THEN 1 ELSE 0 END AS pings
FROM timed_trips t
JOIN zones p ON p.locationid = t.pulocationid
JOIN zones q ON q.locationid = t.dolocationid
