SELECT CASE grouping(month, borough, locationid)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, borough, locationid, count(*) AS trips,
       round(fsum(fare_amount) FILTER (isfinite(fare_amount)), 2) AS fare_sum,
       round(fsum(tip_amount) FILTER (isfinite(tip_amount)), 2) AS tip_sum,
       round(fsum(fare_amount + tip_amount) FILTER (isfinite(fare_amount) AND isfinite(tip_amount)), 2)
           AS profit_sum
FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trip_history)
JOIN (
    SELECT locationid, arg_min(coalesce(borough, '(none)'), feature_id) AS borough FROM zones GROUP BY 1
) ON locationid = pulocationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ROLLUP (month, borough, locationid)
HAVING count(*) > 0
