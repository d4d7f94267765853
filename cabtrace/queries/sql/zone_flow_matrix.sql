WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips, avg(d) AS mean_seconds,
           quantile_disc(d, 0.5) AS median_seconds,
           round(fsum(fare_amount + tip_amount) FILTER (isfinite(fare_amount) AND isfinite(tip_amount)), 2)
               AS profit_sum
    FROM known_history
    WHERE d BETWEEN 1 AND 21600
    GROUP BY 1, 2
)
SELECT r.pulocationid, r.dolocationid, r.trips,
       r.trips / sum(r.trips) OVER (PARTITION BY r.pulocationid) AS share_of_origin,
       r.mean_seconds, r.median_seconds, r.profit_sum, coalesce(back.trips, 0) AS return_trips
FROM routes r
LEFT JOIN routes back ON back.pulocationid = r.dolocationid AND back.dolocationid = r.pulocationid
